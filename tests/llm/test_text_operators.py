"""Text operators against brute force, exact round trips and planted cases.

All texts are made up for the tests, including the insults.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest

from quire.llm import (
    decontamination,
    fingerprints,
    host_trust,
    language,
    packing,
    passages,
    sharding,
    simhash,
    suffixes,
    toxicity,
)

RNG = np.random.default_rng(5)
WORDS = ["".join(RNG.choice(list("abcdefghij"), RNG.integers(2, 8))) for _ in range(3000)]


def prose(words: int) -> str:
    return " ".join(RNG.choice(WORDS, words))


LONG = prose(400)
TEXTS = [
    LONG, LONG, LONG.replace(WORDS[0], "x") + " end", None, "", " \n ", "one", "éé ßß " * 30, prose(3000),
    prose(60) + " " + LONG[:700] + " " + prose(60), "1234 !?", prose(80), prose(80),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, text, "clash") for i, text in enumerate(TEXTS)] + [(None, "no id here", None), (0, LONG, "again")]
    return spark.createDataFrame(rows, "doc_id long, text string, size string").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_shards_differ_by_one_row_at_most(docs, empty):
    rows = sharding.shard_documents(docs, 4).collect()
    slots = [sorted(r["slot"] for r in rows if r["shard"] == shard) for shard in range(4)]
    assert sorted(map(len, slots)) == [3, 4, 4, 4] and all(s == list(range(len(s))) for s in slots)
    assert sharding.shard_documents(empty).count() == 0


def test_one_more_shard_moves_few_documents(spark):
    many = spark.range(20_000).selectExpr("id AS doc_id", "'t' AS text")
    before = {r["doc_id"]: r["shard"] for r in sharding.shard_documents(many, 8).collect()}
    after = {r["doc_id"]: r["shard"] for r in sharding.shard_documents(many, 9).collect()}
    assert sum(before[i] != after[i] for i in before) < 0.35 * len(before)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_packed_pieces_fill_their_sequences(docs, empty):
    tokenizer = packing.read_tokenizer()
    rows = packing.pack_documents(docs, tokenizer, tokens=64).orderBy("sequence_id", "offset").collect()
    ends: dict[int, int] = {}
    for row in rows:
        assert row["offset"] == ends.get(row["sequence_id"], 0)
        ends[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(ends.values()) <= 64
    words = packing.WordIds(tokenizer)
    for text in ["It's <|endoftext|> A.", "ΑΣ É, é. x.. İ", "a\xa0b 12 .,", *filter(None, TEXTS)]:
        assert words.of(text.encode()) == words.encode(text)
    assert packing.pack_documents(empty, tokenizer).count() == 0


def test_fingerprints_estimate_shared_shingles(docs, empty):
    rows = fingerprints.compare_with_edits(docs.where("doc_id is not null").dropDuplicates(["doc_id"])).orderBy("doc_id").collect()
    texts = [text or "" for text in TEXTS]
    for i, row in enumerate(rows):
        half, following = len(texts[i]) // 2, texts[(i + 1) % len(texts)]
        edited = texts[i][: len(texts[i]) - half] + following[:half]
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert rows[0]["near_next"] == 1 and rows[0]["fingerprint"] == rows[1]["fingerprint"] and rows[11]["near_next"] < 0.05
    assert fingerprints.compare_with_edits(docs).count() == len(TEXTS) + 2 and fingerprints.compare_with_edits(empty).count() == 0


def test_simhash_groups_equal_brute_force(spark, docs, empty):
    centres = [int(x) for x in RNG.integers(0, 2**63, 40)]
    values = {c ^ sum({1 << int(b) for b in RNG.integers(0, 64, RNG.integers(0, 7))}) for c in centres for _ in range(12)}
    values = np.array(sorted(values), dtype=np.uint64)
    one, other = np.nonzero(np.bitwise_count(values[:, None] ^ values[None, :]) <= 4)
    expected = simhash.merged_labels(np.arange(len(values)), one, other)
    rows = spark.createDataFrame([(int(v.view(np.int64)), i) for i, v in enumerate(values)], "fingerprint long, id long")
    labels = np.arange(len(values))
    for node, component in simhash.connected(simhash.fingerprint_links(rows, 4)).collect():
        labels[node] = component
    assert (labels == expected).all()
    groups = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    assert groups[3] == 0 and groups[12] == groups[15] == 9 and simhash.near_duplicates(empty).count() == 0


def test_repeated_strings_equal_brute_force(docs, empty, monkeypatch):
    first: dict[bytes, int] = {}
    expected = {}
    for i, text in enumerate(t or "" for t in TEXTS):
        data = text.encode()
        gone = np.zeros(len(data), dtype=bool)
        for at in range(len(data) - suffixes.MATCH + 1):
            if first.setdefault(data[at : at + suffixes.MATCH], i) < i:
                gone[at : at + suffixes.MATCH] = True
        expected[3 * i] = bytes(b for b, cut in zip(data, gone, strict=True) if not cut)
    monkeypatch.setattr(suffixes, "ARRAY_BYTES", 1000)
    for shard_bytes in (2000, 1 << 20):
        found = suffixes.without_repeats(docs, shard_bytes).where("doc_id is not null").collect()
        assert all(bytes(row["kept"]) == expected[row["doc_id"]] for row in found) and len(found) == len(TEXTS) + 1
    assert suffixes.without_repeats(empty).count() == 0


def test_first_owners_of_windows_under_one_key_and_several(monkeypatch):
    monkeypatch.setattr(suffixes, "ARRAY_BYTES", 700)
    chance = np.random.default_rng(1)
    for n_keys in (1, 2, 40):
        # Made-up pieces of two letters; pieces of different keys share no window.
        keys = chance.integers(0, n_keys, 60).astype(np.uint64)
        pieces = [bytes([65 + int(key)] * 10 + chance.choice([48, 49], chance.integers(1, 4)).tolist()) * 12 for key in keys]
        owners, first = chance.integers(0, 30, 60), {}
        windows = [[piece[at : at + suffixes.MATCH] for at in range(len(piece) - suffixes.MATCH + 1)] for piece in pieces]
        for owner, own in zip(owners.tolist(), windows, strict=True):
            for window in own:
                first[window] = min(first.get(window, owner), owner)
        found = suffixes.first_owners(pieces, owners, keys)
        assert [part.tolist() for part in found] == [[first[window] for window in own] for own in windows]


def test_repeated_passage_inside_other_text_is_found(docs, empty):
    rows = passages.repeated_passages(docs).collect()
    assert {3, 6, 27} <= {r["doc_id"] for r in rows} and not {24, 33, 36} & {r["doc_id"] for r in rows}
    assert passages.repeated_passages(empty).count() == 0


def test_repeated_words_and_short_repeats(spark):
    # Made-up texts: 1 and 2 share 60 equal words in a row, 3 and 4 share only 8 words.
    short = prose(8)
    texts = [f"{prose(80)} {'ha ' * 60}{prose(80)}" for _ in range(2)] + [f"{prose(80)} {short} {prose(80)}" for _ in range(2)]
    held = spark.createDataFrame(list(enumerate(texts, start=1)), "doc_id long, text string")
    assert {(r["doc_id"], r["kept_doc_id"]) for r in passages.repeated_passages(held).collect()} == {(2, 1)}


def test_edited_benchmark_items_are_found(spark, docs, empty):
    item = prose(40)
    edited = item.split(" ")
    edited[12], edited[30] = "changed", "words"
    held = spark.createDataFrame([(1, prose(50) + " " + " ".join(edited) + " " + prose(50)), (2, prose(200)), (3, item), (4, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.find_items(held, items).collect()} == {(1, 7), (3, 7)}
    assert decontamination.find_items(empty, items).count() == 0 and decontamination.find_items(docs, items.limit(0)).count() == 0


def test_longest_rule_decides_and_hosts_decide_the_rest(spark):
    urls = ["http://A.Example.ORG/es/x", "http://example.org/en/2", "http://b.com/de/1", "http://b.com/en/1", "x", None, "http://c.org?/", "http://d.net/"]
    links = {7: '<a href="https://b.com/en/1">'}
    rows = [(i, url, links.get(i)) for i, url in enumerate(urls)]
    found = {r["page_id"]: r for r in host_trust.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [found[i]["rule"] for i in range(8)] == ["example.org/es/", "org/", "com/de/", None, None, None, None, None]
    assert [found[i]["verdict"] for i in range(8)] == ["block", "allow", "block", "block", "allow", "allow", "allow", "block"]
    assert found[0]["host"] == "a.example.org" and found[5]["host"] == found[5]["path"] == ""


def test_language_of_held_out_texts(spark, docs, empty):
    sets = {"aa": "kira moto suna", "bb": "grosz szczy trzeb", "cc": "eau oeil ceux"}
    rows = [(" ".join(RNG.choice(words.split(), 12)), lang) for lang, words in sets.items() for _ in range(30)]
    model = language.fit_languages(spark.createDataFrame([*rows, (None, "aa"), ("x", None)], "text string, lang string"))
    tried = spark.createDataFrame([("moto kira",), ("trzeb szczy",), ("12 !",), (None,), ("ceux " * 200_000,)], "text string")
    found = [r["x"]["lang_pred"] for r in tried.select(language.predicted_language(tried, model).alias("x")).collect()]
    assert found == ["aa", "bb", "und", "und", "cc"]
    nothing = language.fit_languages(empty.selectExpr("text", "text AS lang"))
    assert {r["x"]["lang_pred"] for r in docs.select(language.predicted_language(docs, nothing).alias("x")).collect()} == {"und"}


def test_toxic_word_is_found_in_held_out_texts():
    texts = [prose(60) for _ in range(400)]
    labels = np.arange(400) % 2
    marked = [f"{t[:150]} grumblewit {t[150:]}" if toxic else t for t, toxic in zip(texts, labels, strict=True)]
    model = toxicity.train(marked[:300], labels[:300], np.ones(300))
    predicted = model.scores(marked[300:]) >= toxicity.TOXIC_FROM
    assert np.mean(predicted == labels[300:]) > 0.9
    assert 0 <= model.scores(["", "a", prose(50_000)]).min() <= 1
