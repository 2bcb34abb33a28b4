"""Spelling variants, piece encoding and tokenizer alignment against brute force and the tokenizers' own libraries.

All words and texts are made up for the tests.
"""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quire.llm import alignment, pieces, spelling

needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
LETTERS = "aAbeéthinöß ,.\n\r\t_0193²½'\"({});*/　\xa0\x00\x1c\x85的中😀🏽́İЖж<>sé"
TEXTS = ["", " ", "  a", "a  ", "don't <|endoftext|>\n\n", "<s> hi</s><0x41>", "x" * 3000, "的" * 500, " " * 70 + "b", "--- ==== ((", "I'll we'Re", "a\n\n b\r\n"]


def some_texts(n: int) -> list[str]:
    rng = random.Random(2)
    words = ["the", " the", "tion", "'s", "ing ", "();", "  ", "\n", "Straße", "naïve", "12", "%"]
    mixed = ["".join(rng.choice(LETTERS) for _ in range(rng.randint(1, 30))) for _ in range(n)]
    return TEXTS + mixed + ["".join(rng.choice(words) for _ in range(rng.randint(1, 12))) for _ in range(n)]


def test_near_words_equal_brute_force(spark):
    rng = random.Random(1)
    words = {"".join(rng.choice("abc") for _ in range(rng.randint(1, 6))) for _ in range(250)}
    words |= {"a" * n for n in range(1, 12)} | {"héllo", "hello", "hell", "x" * 5000, "x" * 4999, "的一", "的"}
    want = set()
    for word in words:
        spots = range(len(word)) if len(word) < 50 else range(1)
        for other in {word[:i] + word[i + 1 :] for i in spots} & words:
            want |= {(word, other), (other, word)}
        want |= {(word, other) for i in spots for c in "abcehloéx的" if (other := word[:i] + c + word[i + 1 :]) != word and other in words}
    held = spark.createDataFrame([(w,) for w in [*words, None, "a"]], "word string")
    assert {tuple(row) for row in spelling.near_words(held).collect()} == want
    assert spelling.near_words(held.limit(0)).isEmpty()


def test_forms_lead_to_the_most_frequent_spelling(spark):
    counts = [("receive", 5000), ("recieve", 40), ("receeve", 500), ("receve", 4), ("lantern", 7), ("lanterns", 60), ("banter", 1), ("lanternz", 60)]
    found = {r.word: r for r in spelling.spelling_groups(spark.createDataFrame(counts, "word string, n long")).collect()}
    assert len(found) == len(counts)
    assert (found["receve"].form, found["receve"].root, found["receve"].n_near, found["receve"].form_n) == ("receive", "receive", 3, 5000)
    assert (found["receeve"].form, found["receeve"].n_near) == ("receive", 3)
    assert (found["lantern"].form, found["lantern"].root, found["lantern"].n_near, found["lantern"].form_n) == (None, "lantern", 2, None)
    assert (found["banter"].n_near, found["banter"].root) == (0, "banter")
    chain = [("abcdefg", 1), ("abcdefgh", 10), ("abcdefghi", 100), ("abcdefghij", 1000), ("abcdefghijk", 10_000)]
    roots = spelling.spelling_groups(spark.createDataFrame(chain, "word string, n long")).select("root").distinct().collect()
    assert [r.root for r in roots] == ["abcdefghijk"]


def test_words_come_from_whole_runs_of_letters(spark):
    docs = [(1, "The Ångström-LANTERNS, lanterns", "x"), (2, None, "x"), (2, "lanterns1lanterns", "x"), (None, "abcdefgh" * 9000, "x")]
    docs = spark.createDataFrame(docs, "doc_id long, text string, run string")
    counts = {r.word: r.n for r in spelling.frequent_words(spelling.letter_runs(docs), min_count=1).collect()}
    assert counts == {"Ångström": 1, "lanterns": 4, "abcdefgh" * 9000: 1}


@needs_tokenizers
def test_pieces_equal_the_library():
    import sentencepiece

    model = pieces.read_model()
    own, library = pieces.Vocabulary(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    for text in [*some_texts(1500), "a▁b ▁"]:
        ids = own.encode(text)
        assert ids.tolist() == library.encode(text), text
        assert own.decode(ids) == library.decode(ids.tolist()), text


@needs_tokenizers
def test_chunks_are_split_as_merging_would():
    own, rng = pieces.Vocabulary(pieces.read_model()), random.Random(7)
    for _ in range(3000):
        chunk = " " + "".join(rng.choice("aeinorstxé") for _ in range(rng.randint(1, 16)))
        assert own.split(chunk) == own.merged(chunk)


@needs_tokenizers
def test_long_texts_are_encoded_in_blocks(monkeypatch):
    own, text = pieces.Vocabulary(pieces.read_model()), " ".join(some_texts(200))
    whole = own.encode(text).tolist()
    monkeypatch.setattr(pieces, "BLOCK_CHARS", 100)
    assert own.encode(text).tolist() == whole


@needs_tokenizers
def test_piece_columns(spark):
    model = pieces.read_model()
    docs = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, None), (3, "")], "doc_id long, text string")
    ids = docs.select("doc_id", pieces.encoder(model)("text").alias("ids"))
    found = ids.select("doc_id", F.size("ids").alias("n"), pieces.decoder(model)("ids").alias("text")).collect()
    assert sorted((r.doc_id or 0, r.n, r.text) for r in found) == [(0, 0, ""), (1, 2, "one two"), (1, 2, "one two"), (3, 0, "")]
    assert ids.limit(0).count() == 0


def overlaps(one: list[int], other: list[int]) -> tuple[int, int]:
    """Groups and overlapping pairs by comparing every token with every other."""
    spans = [list(zip([0, *ends[:-1]], ends, strict=True)) for ends in (one, other)]
    return len(set(one) & set(other)), sum(a < d and c < b for a, b in spans[0] for c, d in spans[1])


def test_shared_groups_cut_at_every_common_end():
    rng = random.Random(3)
    for _ in range(500):
        size = rng.randint(1, 40)
        one, other = (sorted({size, *(rng.randint(1, size) for _ in range(rng.randint(0, 15)))}) for _ in range(2))
        groups = alignment.shared_groups(one, other)
        assert [(one[high - 1], other[other_high - 1]) for _, high, _, other_high in groups] == [(end, end) for end in sorted(set(one) & set(other))]
        assert [g[0] for g in groups] == [0, *(g[1] for g in groups[:-1])] and [g[2] for g in groups] == [0, *(g[3] for g in groups[:-1])]


@needs_tokenizers
def test_alignment_equals_brute_force():
    model = pieces.read_model()
    aligned = alignment.AlignedWords(alignment.read_byte_bpe(), model)
    second = aligned.second
    for text in filter(None, some_texts(400)):
        first = aligned.first.encode(" " + text, add_special_tokens=False).ids
        others = second.encode(text).tolist()
        ends, other_ends = np.cumsum([len(aligned.first_bytes[n]) for n in first]).tolist(), np.cumsum([len(second.surfaces[n]) for n in others]).tolist()
        found = aligned.align(text)
        if len(text) < 200:
            assert (found["n_groups"], len(found["links"])) == overlaps(ends, other_ends), text
        assert (found["n_a"], found["n_b"]) == (len(first), len(others))
        sides = [group.split("|") for group in found["groups"].split(";")]
        assert ",".join(a for a, _ in sides) == ",".join(map(str, first)) and ",".join(b for _, b in sides) == ",".join(map(str, others))
    assert aligned.align("a▁b")["n_a"] == aligned.align("")["n_groups"] == 0


@needs_tokenizers
def test_new_words_of_a_text_are_encoded_together(monkeypatch):
    texts = [*filter(None, some_texts(400)), "two new\nwords, then\n\nanother one\n"]
    one_by_one, together = (alignment.AlignedWords(alignment.read_byte_bpe(), pieces.read_model()) for _ in range(2))
    calls = []
    monkeypatch.setattr(one_by_one, "learn", lambda words: None)
    monkeypatch.setattr(together.second, "part_ids", lambda part, encode=together.second.part_ids: calls.append(part) or encode(part))
    for text in texts:
        calls.clear()
        found, late = together.align(text), list(calls)
        want = one_by_one.align(text)
        assert found.pop("links").tolist() == want.pop("links").tolist() and found == want, text
    assert late == [","] and dict(together) == dict(one_by_one)


@needs_tokenizers
def test_aligned_texts_leave_in_small_batches(spark):
    align = alignment.aligner(alignment.read_byte_bpe(), pieces.read_model()).func
    texts = pa.array(["one two", None, "three"] * 700)
    found = list(align(iter([texts, texts[:0], texts[:1]])))
    assert max(map(len, found)) <= alignment.BATCH_ROWS and sum(map(len, found)) == len(texts) + 1
    assert pa.concat_arrays(found).field("n_groups").to_pylist()[1::3] == [0] * 700


@needs_tokenizers
def test_link_counts_over_the_corpus(spark, monkeypatch):
    texts = ["the cat", "the the dog", "a cat", None, "", "a▁b", "the cat"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    align = alignment.aligner(alignment.read_byte_bpe(), pieces.read_model())
    found = docs.select("doc_id", align("text").alias("x")).select("doc_id", "x.*")
    links = {r.doc_id: [(x.a, x.b, x.times) for x in r.links] for r in found.collect()}
    held: dict[tuple[int, int], int] = {}
    for row in links.values():
        for a, b, _ in row:
            held[a, b] = held.get((a, b), 0) + 1
    best = {a: max(n for (other, _), n in held.items() if other == a) for a, _ in held}
    want = {
        doc: (sum(n for _, _, n in row), sum(n for a, b, n in row if held[a, b] == best[a]), sum(n * held[a, b] for a, b, n in row)) for doc, row in links.items()
    }
    for limit in (1_000_000, 0):  # broadcast, and shuffled
        monkeypatch.setattr(alignment, "BROADCAST_PAIRS", limit)
        counted = alignment.with_link_counts(found).collect()
        assert {r.doc_id: (r.n_links, r.n_best, r.count_sum) for r in counted} == want
    assert want[3] == want[4] == want[5] == (0, 0, 0) and want[0][0] == 2
