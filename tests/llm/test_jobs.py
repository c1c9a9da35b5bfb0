"""The jobs over a folder of tables, on small made-up tables with missing values, repeated texts and a long text."""

import hashlib
from collections import Counter, defaultdict
from zlib import crc32

import pytest

from ratekit.llm import jobs

TEXTS = {i: f"document {i % 50} about Things" for i in range(160)} | {160: None, 161: "", 162: "Long words " * 30_000, 163: "\n"}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = [(i, text, None if i % 7 == 0 else "en", "web", None if text is None else len(text)) for i, text in TEXTS.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    vectors = [(i, None if i == 7 else [float(i % 9), float(i % 5), float(i % 4) / 2]) for i in range(250)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{folder}/embeddings.parquet")
    return folder


def test_manifest_proofs_tell_changed_documents(spark, tables):
    got = jobs.manifest_proofs(spark, tables)
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    rows = {r.doc_id: r for r in got.collect()}
    assert rows.keys() == TEXTS.keys() and len({r.root for r in rows.values()}) == 1 and len({r.subroot for r in rows.values()}) == 2
    for i, text in TEXTS.items():
        changed = crc32(str(i).encode()) % 3 == 0 and text is not None and text != text.lower()
        assert rows[i].verified == (not changed)
    assert rows[161].leaf == hashlib.sha256(b"3:1613:web" + (b"-" if 161 % 7 == 0 else b"2:en") + b"1:00:").hexdigest()


def test_whitened_embeddings_have_a_row_for_each_component(spark, tables):
    got = jobs.whitened_embeddings(spark, tables)
    assert dict(got.dtypes) == {"vec_id": "bigint", "component": "int", "n": "bigint", "deviation": "bigint", "whitened": "double",
                                "explained": "double", "identity_error": "double"}
    rows = got.collect()
    assert Counter(r.component for r in rows) == {1: 249, 2: 249, 3: 249} and rows[0].n == 180 and rows[0].identity_error < 1e-9


def test_nearest_embeddings_answer_every_hundredth(spark, tables):
    got = jobs.nearest_embeddings(spark, tables)
    assert dict(got.dtypes) == {"query_id": "bigint", "rank": "int", "vec_id": "bigint", "score": "bigint"}
    x = {i: [1024 * (i % 9), 1024 * (i % 5), 512 * (i % 4)] for i in range(250) if i != 7}
    want = set()
    for q in (0, 100, 200):
        scores = sorted((-sum(a * b for a, b in zip(x[q], x[i])), i) for i in x if i != q)[:10]
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)}
    assert set(map(tuple, got.collect())) == want


def test_shards_are_whole_and_even(spark, tables):
    rows = jobs.balanced_shards(spark, tables).collect()
    assert sorted(r.doc_id for r in rows) == sorted(TEXTS) and all(0 <= r.shard < 24 for r in rows)
    slots = defaultdict(list)
    for r in rows:
        data = (TEXTS[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(data) + 8, crc32(data), "bytes", None)
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_exact_duplicates_keep_the_largest_id(spark, tables):
    groups = defaultdict(list)
    for i, text in TEXTS.items():
        groups[text or ""].append(i)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in jobs.exact_duplicates(spark, tables).collect()}
    assert got == {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
