"""Stages of the corpus pipeline on documents whose ids repeat or are missing, and on none. All texts are made up."""

from __future__ import annotations

import os

import numpy as np
import pytest

import corpus_pipeline
from quire.llm import decontamination, packing, suffixes

RNG = np.random.default_rng(8)


def prose(words: int) -> str:
    return " ".join("".join(RNG.choice(list("abcdefghij"), RNG.integers(3, 9))) for _ in range(words))


A, B, C, ITEM = prose(80), prose(80), prose(80), prose(40)
ROWS = [(1, A), (2, A), (2, B), (None, C), (None, B + " " + A[:200]), (3, None), (3, ""), (4, prose(20) + " " + ITEM), (4, C[:100] + " new words"), (2, B)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, text, "en", len(text or "")) for i, text in ROWS], "doc_id long, text string, lang string, n_chars long").repartition(3)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def held(df):
    return sorted((r.doc_id or 0, r.text or "") for r in df.collect())


def test_one_document_of_each_group_stays(spark, docs):
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    texts = [text for _, text in held(kept)]
    assert (1, A) in held(kept) and texts.count(A) == texts.count(B) == texts.count(C) == texts.count("") == 1


def test_cut_texts_stay_with_their_rows(spark, docs):
    kept = held(corpus_pipeline.cut_repeated_strings(spark, docs, ""))
    assert (1, A) in kept and kept.count((2, B)) == 2 and (2, A) not in kept
    # Rows without an id come last, so document 4 has the start of C first.
    assert (0, C) not in kept and any(i == 0 and text.endswith(C[120:]) for i, text in kept)
    assert not any(i == 0 and A[:200] in text for i, text in kept)
    rest = suffixes.without_repeats(docs).where("doc_id = 2").collect()
    assert sorted((r.n_bytes, r.n_removed) for r in rest) == sorted([(len(A), len(A)), (len(B), 0), (len(B), 0)])


def test_language_and_benchmark_stages(spark, docs, tables):
    assert held(corpus_pipeline.identify_language(spark, docs, "")) == sorted((i or 0, text) for i, text in ROWS if text)
    assert {i for i, _ in held(corpus_pipeline.drop_benchmark_items(spark, docs, tables))} == {0, 1, 2, 3}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_every_stage_takes_an_empty_table(spark, docs, tables):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), tables).count() == 0
    assert corpus_pipeline.pack(spark, docs, tables).select("doc_id").count() == len(ROWS)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_dotted_capitals_before_punctuation():
    words = packing.WordIds(packing.read_tokenizer())
    for _ in range(2000):
        text = "".join(RNG.choice(list("İIıéa.,́ Bß"), RNG.integers(1, 9)))
        assert words.of(text.encode()) == words.encode(text), text


def test_edited_benchmark_items_are_found_by_share_of_edits():
    items = [decontamination.plain(prose(RNG.integers(20, 60))) for _ in range(60)]
    index = decontamination.Items(list(range(60)), items)
    for share in (0.05, 0.10, 0.15):
        planted = []
        for item in items:
            letters = list(item.decode())
            for _ in range(int(share * len(letters))):
                at, kind = RNG.integers(len(letters)), RNG.integers(3)
                letters[at : at + (kind > 0)] = [] if kind == 1 else [RNG.choice(list("abcdefghij "))]
            planted.append(decontamination.plain(f"{prose(60)} {''.join(letters)} {prose(60)}"))
        assert len({(text, item) for text, item, _, _ in index.search(planted) if text == item}) >= 57


def test_short_benchmark_items_are_found_unchanged():
    index = decontamination.Items([5, 6, 7, 8], [b"to be or", b"to be or", b"", b"blue lanterns at noon"])
    found = {(text, item) for text, item, _, _ in index.search([b"to be or", b"unto be or", b"he wants to be or not", b"", b"seven blue lanterns at noon"])}
    assert found == {(0, 0), (0, 1), (2, 0), (2, 1), (4, 3)}
