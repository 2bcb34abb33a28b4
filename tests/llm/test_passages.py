"""Near copies of paragraphs are found, and linked sparsely."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from quire.llm import passages


def prose(chance: random.Random, words: int) -> list[str]:
    # Made-up words.
    return ["".join(chance.choices("abcdefghij", k=6)) for _ in range(words)]


def shingles(words: list[str]) -> set[tuple[str, ...]]:
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_edited_paragraphs_are_found(spark):
    chance = random.Random(8)
    rows, similar = [], []
    for i in range(300):
        paragraph = prose(chance, 60)
        edited = list(paragraph)
        for at in chance.sample(range(60), chance.choice([1, 2])):
            edited[at] = "changed"
        rows.append((i, " ".join(paragraph)))
        # The near copy stands between lines of its document's own.
        lines = prose(chance, 40), edited, prose(chance, 30)
        rows.append((1000 + i, "\n".join(" ".join(line) for line in lines)))
        one, other = shingles(paragraph), shingles(edited)
        if len(one & other) >= 0.8 * len(one | other):
            similar.append(i)
    rows += [(2000, None), (2001, ""), (None, rows[0][1])]
    found = {row.doc_id: row for row in passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    whole = [i for i in similar if 1000 + i in found and (found[1000 + i].first_word, found[1000 + i].words, found[1000 + i].kept_doc_id) == (40, 60, i)]
    assert len(similar) > 100 and len(whole) >= 0.95 * len(similar)
    assert all(doc_id >= 1000 and row.first_word >= 40 and row.first_word + row.words <= 100 for doc_id, row in found.items())


def test_links_join_the_same_groups_as_all_similar_pairs():
    numbers = np.random.default_rng(4)
    base = numbers.integers(0, 1 << 62, 40).astype(np.uint64)
    sets = []
    for i in range(200):
        values = base.copy() if i % 3 else numbers.integers(0, 1 << 62, 40).astype(np.uint64)
        values[numbers.integers(0, 40, numbers.integers(0, 9))] = numbers.integers(0, 1 << 62)
        sets.append(values)
    table = pa.table({"text": pa.array(range(200), pa.int64()), "shingles": [values.tobytes() for values in sets]})
    links = passages.similar_texts(table)

    def groups(pairs) -> list[int]:
        group = list(range(200))
        for one, other in pairs:
            old, new = group[one], group[other]
            group = [new if g == old else g for g in group]
        return [group.index(g) for g in group]

    def alike(one: int, other: int) -> bool:
        a, b = set(sets[one].tolist()), set(sets[other].tolist())
        return len(a & b) >= 0.8 * len(a | b)

    pairs = [(i, j) for i in range(200) for j in range(i) if alike(i, j)]
    found = list(zip(links["one"].to_pylist(), links["other"].to_pylist(), strict=True))
    assert set(found) <= set(pairs) and len(found) < 200
    assert groups(found) == groups(pairs)


def test_shards_hear_which_keys_stand_for_several_texts():
    sent = [([5, 7, 9], [1, 1, 1]), ([5, 7, 8], [1, 2, 3]), ([6, 6], [1, 2])]
    rows = [(3, shard, *(np.array(part, dtype=np.uint32).tobytes() for part in parts)) for shard, parts in enumerate(sent)]
    heard = passages.match_texts(passages.table(passages.KEYS, rows)).to_pylist()
    found = {r["shard"]: (np.frombuffer(r["places"], np.int32).tolist(), np.frombuffer(r["several"], bool).tolist()) for r in heard}
    assert found == {0: ([0, 1], [False, True]), 1: ([0, 1], [False, True])} and {r["bucket"] for r in heard} == {3}
