"""Short benchmark items inside documents."""

from ratekit.llm import decontamination


def test_short_items_found_inside_documents(spark, make_docs):
    items = spark.createDataFrame([(1, "Blue river"), (2, "stone"), (3, "one two three four"), (4, "one two three four five six")], "item_id long, text string")
    texts = ["a walk by the blue, river today and a blue river", "ends with blue", "river begins this one", "stone", None, "x one two three four", "one two three four five six", "blue river"]
    got = decontamination.find_items(make_docs(list(enumerate(texts))), items).collect()
    assert sorted((r.doc_id, r.item_id, r.similarity) for r in got) == [(0, 1, 1.0), (3, 2, 1.0), (5, 3, 1.0), (6, 3, 1.0), (6, 4, 1.0), (7, 1, 1.0)]
