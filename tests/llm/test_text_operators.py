"""Operators on texts against plain versions of the same work."""

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ratekit.llm import decontamination, lm_score, pieces, quality, sharding, substring_dedup, token_files, toxicity

ODD = [None, "", " \t\n", "word", "É à 🙂 ñ x", "same same same", "same same same", "long" * 3000, "a b " * 3000]


@pytest.fixture
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


def prose(rng, n):
    return " ".join(rng.choice(["river", "stone", "Cloud,", "walks", "over", "blue", "seven.", "quiet"]) + rng.choice(["", "s", "ed"]) for _ in range(n))


def test_differencing_is_tight():
    rng = random.Random(1)
    sizes = [rng.randrange(1, 10_000) for _ in range(2000)]
    sums = np.bincount(sharding.differencing(sizes, 24), sizes, 24)
    assert sums.max() - sums.min() < 20
    assert sharding.differencing([], 3) == [] and sorted(sharding.differencing([5, 5, 5], 3)) == [0, 1, 2]


def test_shards_hold_whole_groups_and_gapless_slots(make_docs, ws):
    rows = list(enumerate([*ODD, *(prose(random.Random(i % 300), 20) for i in range(600)), *["hot"] * 300])) + [(None, "no id")]
    got = sharding.balance(make_docs(rows), 5, ws).toPandas()
    assert len(got) == len(rows) and got.groupby("text_crc32").shard.nunique().max() == 1
    assert all(sorted(part.slot) == list(range(len(part))) for _, part in got.groupby("shard"))
    assert got["size"].sum() == sum(len((t or "").encode()) + 8 for _, t in rows)
    assert sharding.balance(make_docs([]), 5, ws.sub("empty")).count() == 0


def test_passages_removed_as_by_a_plain_scan(make_docs, ws):
    rng = random.Random(2)
    shared = [prose(rng, n) for n in (9, 10, 11, 40)]
    texts = [*ODD, *(" ".join((prose(rng, rng.randrange(30)), rng.choice(shared), prose(rng, rng.randrange(30)))) for _ in range(60))]
    first, expected = {}, {}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        gone = set()
        for at in range(len(words) - 9):
            if first.setdefault(tuple(words[at:at + 10]), i) < i:
                gone.update(range(at, at + 10))
        expected[i] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode())
    got = substring_dedup.remove_repeats(make_docs(list(enumerate(texts))), ws, 10).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got} == expected
    assert substring_dedup.remove_repeats(make_docs([]), ws.sub("empty"), 10).count() == 0


def test_long_regular_words_are_told_apart(make_docs, ws):
    """Sums of powers modulo 2^64 are equal for these two words, a Thue-Morse sequence and its opposite."""
    word = "".join("ab"[k.bit_count() % 2] for k in range(1024))
    rest = [f"w{i}" for i in range(49)]
    texts = [" ".join([word, *rest]), " ".join([word.translate(str.maketrans("ab", "ba")), *rest]), "\n".join([word, *rest])]
    got = substring_dedup.remove_repeats(make_docs(list(enumerate(texts))), ws).collect()
    assert {r.doc_id: r.n_removed for r in got} == {0: 0, 1: 0, 2: 50}


def test_items_found_when_edited(spark, make_docs, ws):
    rng = random.Random(3)
    items = [" ".join(f"w{rng.randrange(900)}" for _ in range(n)) for n in (40, 60, 3)]
    edited = items[1].split()
    edited[30] = "other"
    half = " ".join(items[0].split()[:20])
    texts = [f"before {items[0].upper()}, after", f"x y {' '.join(edited)} z", half, items[2], *ODD]
    table = spark.createDataFrame([*enumerate(items), (7, None), (8, "")], "item_id long, text string")
    got = decontamination.find_items(make_docs(list(enumerate(texts))), table)
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(0, 0), (1, 1), (3, 2)}
    kept = decontamination.drop_matches(make_docs([*enumerate(texts), (None, "no id")]), table, ws)
    assert {r.doc_id for r in kept.collect()} == {None, 2, *range(4, len(texts))}
    assert decontamination.find_items(make_docs(list(enumerate(texts))), table.limit(0)).count() == 0


def test_token_files_read_back(make_docs, ws, tokenizers):
    from tokenizers import Tokenizer
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    texts = [*ODD, "It's <|endoftext|> <|ENDOFTEXT|> (done). etc., no..", prose(random.Random(4), 500)]
    files = token_files.write_tokens(make_docs(list(enumerate(texts))), path, ws.path("data"), ws, end_id=1)
    got = sorted(token_files.read_tokens(files, "bigint", ws).collect())
    plain, start = Tokenizer.from_file(path), 0
    for row, text in zip(got, texts, strict=True):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert tuple(row)[1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_files.write_tokens(make_docs([]), path, ws.path("none"), ws.sub("empty")).count() == 0


def test_damage_is_noticed(tmp_path):
    name = str(tmp_path / "x.tokens.zst")
    token_files.write_file(name, iter([(pa.array([5, 6]), [b"abcd" * 50, b"efgh"])]))
    file = token_files.TokenFile(name)
    assert file.ids.to_pylist() == [5, 6] and file[1].tobytes() == b"efgh"
    raw = bytearray(open(name, "rb").read())
    raw[int(file.starts[1]) + 10] ^= 1
    open(name, "wb").write(raw)
    with pytest.raises(Exception):
        token_files.TokenFile(name)[1]


def test_pieces_equal_the_library_and_decode(make_docs, ws, tokenizers):
    import sentencepiece
    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [*ODD, "Hello, world!  (again) …", "été*** Wort### (a)... naïve!? «x», Á, snake_case_ 'tis' it's 3.5% ... ,a, b$$$ x-- y) 好,好", "é" * 200 + "," + " b.", prose(random.Random(5), 300), "x" * 500]
    texts += ["ab  cd\nef", "  two\n\n\tlines;\r\n\r\n    of code \x0b\x0c ", " ", " " * 300 + "x", "\xa0a\u2003b\u3000", "\x1b[0m \x1bn\x1be\x1b\n\0"]
    texts += ["没有空格的中文文本" * 30, "http://example.com/" + "aB3%20-_./" * 40]
    got = {r.doc_id: r for r in pieces.decode(pieces.encode(make_docs(list(enumerate(texts))), path, ws), path).collect()}
    for i, text in enumerate(texts):
        assert got[i].text == (text or "")
        assert got[i].ids == model.encode(text or "")


def lattices(words, vocabulary):
    cutter, kind = lm_score.Cutter(vocabulary), pa.list_(pa.int32())
    starts, numbers = zip(*map(cutter.cut, words))
    return lm_score.Lattices(pa.array(starts, kind), pa.array(numbers, kind), lm_score.piece_sizes(vocabulary))


def test_language_model_sums_over_all_segmentations(make_docs, ws, tokenizers):
    vocabulary, logs = [f"<{b}>" for b in range(256)] + ["▁", "a", "b", "ab", "▁a"], np.log(np.array([1e-4] * 256 + [.1, .2, .1, .3, .2]))
    words = ["b", "ab", "é", "abéab" * 40]
    many = lattices(words, vocabulary)
    found = np.exp(many.log_probabilities(logs))
    assert np.allclose(found[:3], [.1 * .1, .1 * .2 * .1 + .1 * .3 + .2 * .1, .1 * 1e-8], rtol=1e-9)
    counts = many.expected(logs, np.array([0, 2, 0, 0]))
    assert math.isclose(counts[259], 2 * .03 / .052, rel_tol=1e-9)
    # Expected counts are the slope of the log probability in each piece's own.
    for piece in (0xC3, 257, 259, 260):
        step = np.where(np.arange(261) == piece, 1e-5, 0)
        slope = (many.log_probabilities(logs + step) - many.log_probabilities(logs - step)) / 2e-5
        assert math.isclose(many.expected(logs, np.array([1, 2, 3, 4]))[piece], slope @ [1, 2, 3, 4], rel_tol=1e-6)
    rows = list(enumerate([*ODD, *(prose(random.Random(i), 30) for i in range(20))]))
    got = {r.doc_id: r for r in lm_score.score(make_docs(rows), os.path.join(tokenizers, "piece_bpe_32k.model"), ws, "doc_id % 5 <> 1").collect()}
    learned = [(t or "").encode().lower().split() for i, t in rows if i % 5 != 1]
    seen = Counter(w for words in learned for w in words)
    total, distinct = sum(seen.values()) + len(learned), len(seen) + 1
    for i, text in rows:
        counts = [*(seen[w] for w in (text or "").encode().lower().split()), len(learned)]
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(counts), sum(c > 0 for c in counts), total)
        assert math.isclose(got[i].base_score, sum(math.log10((c + .5) / (total + .5 * (distinct + 1))) for c in counts), rel_tol=1e-9)
        assert -math.inf < got[i].score < 0


def test_no_documents_give_no_rows(make_docs, ws, tokenizers):
    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    assert pieces.decode(pieces.encode(make_docs([]), path, ws.sub("pieces")), path).count() == 0
    assert lm_score.score(make_docs([]), path, ws.sub("scores")).count() == 0


def test_classifiers_on_held_out_rows(spark, make_docs):
    rng = random.Random(6)
    rows, labels = list(enumerate(ODD)), []
    for i in range(100, 700):
        bad, rude = i % 4 == 0, i % 3 == 0
        words = prose(rng, 40).split()
        if rude:  # made-up insults for the test
            words[7] = words[20] = rng.choice(["grumbleface", "noodlehead"])
        rows.append((i, " ".join(w + "%%%" if bad else w for w in words)))
        labels.append((i, int(not bad), int(rude)))
    rows.append((900, "river n00dl3h3ad stone n o o d l e h e a d"))
    docs, table = make_docs(rows), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    for module, column in ((quality, 1), (toxicity, 2)):
        scores = {r.doc_id: r.score for r in module.score(docs, module.fit(docs, table.where("doc_id % 5 > 0"))).collect()}
        assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores.values())
        held_out = [row for row in labels if row[0] % 5 == 0]
        assert sum((scores[row[0]] >= .5) == row[column] for row in held_out) / len(held_out) > .95
    assert scores[900] > .5
    assert module.score(docs, module.fit(docs, table.limit(0))).where("score <> 0.5").count() == 0
    kept = quality.keep_above(docs, quality.fit(docs, table), .5)
    assert kept.columns == docs.columns and {100, 104} & {r.doc_id for r in kept.collect()} == set()


def test_spelling_finds_word_boundaries(make_docs):
    rng = random.Random(7)
    text = " ".join(rng.choice(["you", "a", "hate", "noodlehead", "moron", "river", "stone", "hat"]) for _ in range(3000))  # made-up text for the test
    speller = toxicity.spelling_model(make_docs([(1, text)]))
    disguised = ["a m o r o n", "y o u m o r o n", "y.o.u a m-0-r-0-n", "hat3", "river!", "y0u m0r0n!!", "stone 100 $15"]
    texts, bounds = toxicity.restored(pa.record_batch({"text": disguised}), speller)
    found = [texts[a:b].tobytes().decode() for a, b in zip(bounds, bounds[1:])]
    assert [" ".join(t.replace(".", " ").replace("-", " ").split()) for t in found] == ["a moron", "you moron", "you a moron", "hate", "river", "you moron", "stone 100 $15"]


def test_spelling_is_learned_from_all_documents(spark, make_docs):
    docs = make_docs([(1, "river stone"), (2, "quixotic"), (3, None)])
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    speller = toxicity.fit(docs, labels)[0]
    assert {"riv", "qui", "ic^", "^^q"} <= set(speller.known)


def test_scores_are_sums_over_segmentations(spark, make_docs, ws, tokenizers):
    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    got = {r.doc_id: r.score for r in lm_score.score(make_docs([(1, "river stone river"), (2, "river"), (3, "unseen")]), path, ws, "doc_id < 3").collect()}
    vocabulary, logs = lm_score.vocabulary_pieces(path)
    logs = lm_score.fit(lm_score.cut_words(spark.createDataFrame([("river", 3), ("stone", 1)], "word string, c long"), vocabulary), vocabulary, logs)
    end = 3 / 8  # two ends among six symbols, one more of each kind
    for i, words in {1: ["river", "stone", "river"], 2: ["river"], 3: ["unseen"]}.items():
        assert math.isclose(got[i] * math.log(10), sum(math.log(1 - end) + p for p in lattices(words, vocabulary).log_probabilities(logs)) + math.log(end), rel_tol=1e-6)
