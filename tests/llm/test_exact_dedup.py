import hashlib
from collections import defaultdict

import pytest

from ratekit.llm import exact_dedup

ROWS = ([(i, f"text number {i % 40}") for i in range(120)] + [(200, None), (201, ""), (202, " "), (203, "Text number 1")]
        + [(300 + i, "copied everywhere") for i in range(500)] + [(900, "very long " * 50_000), (901, "very long " * 50_000), (None, "no id")])


def test_marks_agree_with_plain_grouping(make_docs, ws):
    groups = defaultdict(list)
    for i, text in ROWS:
        groups[text or ""].append(i)
    got = exact_dedup.mark_duplicates(make_docs(ROWS), ws).collect()
    assert len(got) == len(ROWS)
    by_id = {r.doc_id: r for r in got}
    for i, text in ROWS:
        group, row = groups[text or ""], by_id[i]
        largest = max(group) if group != [None] else None
        assert (row.keep_id, row.group_size, row.kept) == (largest, len(group), i == largest)
        assert row.text_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_rows_kept_whole(make_docs, ws):
    docs = make_docs([*ROWS, (901, "very long " * 50_000)])
    kept = exact_dedup.drop_duplicates(docs, ws)
    assert kept.columns == docs.columns
    texts = [r.text or "" for r in kept.collect()]
    assert sorted(texts) == sorted({t or "" for _, t in ROWS})


def test_a_full_filter_changes_nothing(make_docs, ws, monkeypatch):
    monkeypatch.setattr(exact_dedup, "MAX_FILTER_BITS", 64)
    got = exact_dedup.mark_duplicates(make_docs(ROWS), ws)
    assert got.where("kept").count() == len({t or "" for _, t in ROWS})


@pytest.mark.parametrize("operator", [exact_dedup.mark_duplicates, exact_dedup.drop_duplicates])
def test_empty_table(make_docs, ws, operator):
    assert operator(make_docs([]), ws).count() == 0


def test_only_possible_repeats_are_shuffled(make_docs, ws):
    keys = ws.write(make_docs([(i, f"t{i}") for i in range(3000)] + [(9000, "t5")])
                    .select("doc_id", exact_dedup.text_digest("text").alias("digest")), "keys")
    bits = exact_dedup.filter_bits(3001)
    hits = exact_dedup.repeated_positions(keys, "digest", bits)
    maybe = exact_dedup.with_repeat_flag(keys, "digest", hits, bits, "maybe").where("maybe")
    assert {5, 9000} <= {r.doc_id for r in maybe.collect()}
    assert maybe.count() < 100
