import hashlib

import pytest
from pyspark.sql import functions as F

from ratekit.llm import merkle

SCHEMA = "group string, id long, text string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels_above(level):
    levels = [level]
    while len(level) > 1:
        level = [digest(*level[i:i + 8]) for i in range(0, len(level), 8)]
        levels.append(level)
    return levels


def climb(levels, i, start):
    """The hash at the top once leaf i is replaced by ``start``, and the siblings met."""
    met = []
    for level in levels[:-1]:
        a = i // 8 * 8
        run = level[a:a + 8]
        run[i - a] = start
        met += run[:i - a] + run[i - a + 1:]
        start, i = digest(*run), i // 8
    return start, met


def manifest_of(spark, ws, rows):
    """Leaves of made-up rows, of which those with even ids were changed later."""
    table = spark.createDataFrame(rows, SCHEMA)
    leaf = merkle.row_digest([F.col("id"), F.col("text")])
    return merkle.build(table.select("group", "id", leaf.alias("leaf"), F.when(F.col("id") % 2 == 0, F.sha2("text", 256)).otherwise(leaf).alias("found")), ws)


@pytest.mark.parametrize("groups", [{"en": 600, None: 9, "de": 8, "a": 1, "é": 65}, {str(i): i % 3 + 1 for i in range(70)}, {"one": 1}, {"one": 9}])
def test_proofs_agree_with_a_plain_tree(spark, ws, groups, monkeypatch):
    monkeypatch.setattr(merkle, "BROADCAST_RUNS", 12)  # so that both parts of the climb have work to do
    rows = [(g, i * 7 % n * 100 + k, f"text {i}") for k, (g, n) in enumerate(groups.items()) for i in range(n)]
    got = {(r.id, r.leaf): r for r in merkle.verify(manifest_of(spark, ws, rows), ws).collect()}
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))

    def leaf(i, text):
        return digest(f"{len(str(i))}:{i}{len(text)}:{text}")
    members = {g: sorted((i, text) for h, i, text in rows if h == g) for g in order}
    trees = {g: levels_above([leaf(i, text) for i, text in members[g]]) for g in order}
    top = levels_above([trees[g][-1][0] for g in order])
    for k, g in enumerate(order):
        for place, (i, text) in enumerate(members[g]):
            row = got[i, leaf(i, text)]
            inner, met = climb(trees[g], place, digest(text) if i % 2 == 0 else row.leaf)
            folded, more = climb(top, k, inner)
            assert (row.group_root, row.folded_root, row.proof_sha256, row.verified) == (trees[g][-1][0], folded, digest(*met, *more), i % 2 == 1)


def test_values_are_told_apart(spark):
    rows = spark.createDataFrame([("a", None), (None, "a"), ("-", "a"), ("", "a"), ("a", ""), ("aa", "")], "x string, y string")
    found = [r[0] for r in rows.select(merkle.row_digest([F.col("x"), F.col("y")])).collect()]
    assert len(set(found)) == len(rows.collect())
    assert found[0] == digest("1:a-")


def test_repeated_rows_and_missing_ids(spark, ws):
    rows = [("en", 1, "same")] * 20 + [("en", None, None)] * 3
    got = merkle.verify(manifest_of(spark, ws, rows), ws)
    assert got.count() == 23 and got.where("verified").count() == 23


def test_empty_table(spark, ws):
    manifest = manifest_of(spark, ws, [])
    assert manifest.root is None and merkle.verify(manifest, ws).count() == 0


def test_row_limit_is_restored(spark, ws):
    before = spark.conf.get("spark.sql.cteRecursionRowLimit")
    merkle.verify(manifest_of(spark, ws, [("en", 1, "x")]), ws)
    assert spark.conf.get("spark.sql.cteRecursionRowLimit") == before
