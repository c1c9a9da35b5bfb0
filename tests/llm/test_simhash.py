import random

import numpy as np
import pytest
import xxhash

from ratekit.llm import simhash


def plain_fingerprint(text, n):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def plain_components(prints, radius):
    root = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def texts():
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)]
    out = [None, "", "  \n", "one", "ONE", "one two three", "é É", "a b c d " * 20_000]
    for _ in range(60):
        words = rng.choices(vocabulary, k=rng.randrange(5, 400))
        out.append(" ".join(words))
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = "changed"
            out.append("\t".join(words))
    return out


def test_components_agree_with_all_pairs(make_docs, ws):
    rows = list(enumerate(texts()))
    got = {r.doc_id: r for r in simhash.near_duplicates(make_docs(rows), ws).collect()}
    prints = [plain_fingerprint(t, 4) for _, t in rows]
    assert [int(got[i].fingerprint, 16) for i, _ in rows] == prints
    assert [got[i].component_id for i, _ in rows] == plain_components(prints, 4)


@pytest.mark.parametrize("radius,extra", [(4, 1), (4, 2), (4, 3), (1, 1), (7, 2)])
def test_every_pair_within_the_radius_shares_a_key(radius, extra):
    rng = random.Random(radius)
    masks = simhash.block_masks(radius + extra, radius)
    for _ in range(300):
        a = rng.getrandbits(64)
        b = a ^ sum(1 << k for k in rng.sample(range(64), radius))
        assert any(a & m == b & m for m in masks)


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 9])
def test_bit_sliced_distances(radius):
    rng = random.Random(radius)
    base = rng.getrandbits(64)
    values = [base ^ sum(1 << k for k in rng.sample(range(64), rng.randrange(0, 14))) for _ in range(200)]
    planes = simhash._planes(np.array(values, np.uint64), list(range(64)))
    for shift in (1, 63, 64, 130):
        active = np.zeros(planes.shape[1] * 64, np.uint8)
        active[:200 - shift] = 1
        got = simhash.near_pairs(planes, shift, np.packbits(active, bitorder="little").view(np.uint64), radius)
        assert got.tolist() == [i for i in range(200 - shift) if (values[i] ^ values[i + shift]).bit_count() <= radius]


def test_a_large_key_is_split_without_losing_links(spark, ws, monkeypatch):
    monkeypatch.setattr(simhash, "CELL_ROWS", 16)
    chain, value = [0], 0
    for k in range(60):
        value ^= 1 << k
        chain.append(value)
    signed = np.array(chain, np.uint64).view(np.int64).tolist()
    prints = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    links = simhash.near_links(prints, 1, ws)
    found = simhash.components(links, ws)
    assert found.count() == len(chain) and found.select("root").distinct().count() == 1


@pytest.mark.parametrize("shuffled", [False, True])
def test_long_chains_take_few_steps(spark, ws, shuffled):
    nodes = list(range(401))
    if shuffled:
        random.Random(1).shuffle(nodes)
    links = [*zip(nodes, nodes[1:]), (7, 7), (900, 1000), (1000, 900)]
    steps = []
    write = ws.write
    ws.write = lambda table, name: steps.append(name) or write(table, name)
    found = simhash.components(spark.createDataFrame(links, "a long, b long"), ws).collect()
    assert sorted(map(tuple, found)) == [(i, 0) for i in range(401)] + [(900, 900), (1000, 900)]
    assert sum(name.startswith("edges") for name in steps) <= 20


def test_one_document_of_each_group_stays(make_docs, ws):
    docs = make_docs([(5, "same words in here"), (3, "same words IN here"), (4, "quite another text"), (None, "no id"), (9, None), (8, "")])
    kept = simhash.keep_first(docs, ws)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {3, 4, None, 8}
    assert simhash.keep_first(make_docs([]), ws.sub("empty")).count() == 0
