"""Benchmark passages in documents, also edited ones.

A window starts at every word of a document and of every benchmark item.  The
CGK embedding reads it by a random walk: each step writes the current
character and, by a random bit for that step and character, moves on or stays.
Texts at a small edit distance so mostly write the same characters.  Each hash
table samples some steps of one walk; windows that agree on them with an item's
are aligned with the item and checked by their exact edit distance.

Several tables, and the many windows of an item, each give a copy another
chance to be found.  A walk is given up as soon as no item agrees with its first
samples, so the search takes few steps for most windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.shingles import mixed, word_spans
from quire.sources.parquet import read_table

# Set for a target recall of 0.95 at 15 edits per 100 characters: more tables find more, and more
# samples spare edit checks but lose edited items.
TABLES = 4
STEPS = 64
SAMPLES = 12
FIRST_SAMPLES = 5
MAX_DIFFERENCE = 0.2  # edits per character of the item
ITEM_BYTES = 16 << 20  # of items searched for at once
TEXT_BYTES = 1 << 18
SEED = 11
FILTER_BITS = 22
FOUND = "doc_id long, item_id long, start long, distance long, similarity double"


class Walks:
    """The random moves and sampled steps of every table; the same in each task."""

    def __init__(self):
        rng = np.random.default_rng(SEED)
        self.moves = rng.integers(0, 2, (TABLES, STEPS, 256)).astype(np.int64)
        # Evenly spaced samples with a random phase, so that early ones decide early.
        self.samples = [np.sort(rng.choice(STEPS, SAMPLES, replace=False)) for _ in range(TABLES)]

    def keys(self, data: np.ndarray, starts: np.ndarray, table: int, wanted: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
        """(window, key, first key, characters read) of the walks from ``starts`` that ``wanted`` does not end."""
        alive, at, key, first = np.arange(len(starts)), starts.copy(), np.zeros(len(starts), dtype=np.uint64), None
        sampled = self.samples[table].tolist()
        for step in range(sampled[-1] + 1):
            letters = data.take(at, mode="clip")
            if step in sampled:
                key = key * np.uint64(257) + letters
                if step == sampled[FIRST_SAMPLES - 1]:
                    first = mixed(key) >> np.uint64(64 - FILTER_BITS)
                    if wanted is not None:
                        kept = np.flatnonzero(wanted.take(first.astype(np.int64)))
                        alive, at, key, first, letters = alive[kept], at[kept], key[kept], first[kept], letters[kept]
            at += self.moves[table, step].take(letters, mode="clip")
        return alive, mixed(key), first, at


def plain(text: str | None) -> bytes:
    """Lower case in ASCII and single spaces, so that only real edits count."""
    return b" ".join((text or "").encode("utf-8", "replace").lower().split())


def edit_distance(item: bytes, text: bytes, most: int) -> int:
    """Fewest edits that turn ``item`` into some part of ``text``; ``most`` + 1 if it takes more."""
    if item in text:
        return 0
    letters = np.frombuffer(text, dtype=np.uint8)
    places = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, dtype=np.int64)
    for letter in item:
        changed = np.minimum(row[1:] + 1, row[:-1] + (letters != letter))
        # Insertions run along the row: a running minimum of cost less position.
        row = np.minimum.accumulate(np.concatenate([[row[0] + 1], changed]) - places) + places
        if row.min() > most:
            return most + 1
    return int(row.min())


class Items:
    """Hash tables over the windows of some benchmark items."""

    def __init__(self, ids: list[int], texts: list[bytes]):
        self.walks, self.ids, self.texts = Walks(), ids, texts
        data = np.frombuffer(b"\n".join(texts) + b"\0" * (STEPS + 1), dtype=np.uint8)
        edges = np.cumsum([0] + [len(text) + 1 for text in texts])
        starts = word_spans(data[: max(0, edges[-1] - 1)])[0]
        owner = np.searchsorted(edges, starts, side="right") - 1
        self.tables, walked = [], np.zeros(len(texts), dtype=bool)
        for table in range(TABLES):
            _, keys, first, ends = self.walks.keys(data, starts, table)
            whole = np.flatnonzero(ends < edges[owner + 1])
            walked[owner[whole]] = True
            order = whole[np.argsort(keys[whole], kind="stable")]
            wanted = np.zeros(1 << FILTER_BITS, dtype=bool)
            wanted[first[whole].astype(np.int64)] = True
            self.tables.append((keys[order], owner[order], (starts - edges[owner])[order], wanted))
        # Items without a whole walk are looked for as they are, between spaces.
        self.short = ahocorasick.Automaton()
        for number in np.flatnonzero(~walked).tolist():
            if texts[number]:
                key = f" {texts[number].decode('latin-1')} "
                self.short.add_word(key, [*self.short.get(key, []), number])
        self.short.make_automaton()

    def search(self, texts: list[bytes]) -> Iterator[tuple[int, int, int, int]]:
        """(text, item, start, distance) of every item found in ``texts``, at its best place."""
        data = np.frombuffer(b"\n".join(texts) + b"\0" * (STEPS + 1), dtype=np.uint8)
        edges = np.cumsum([0] + [len(text) + 1 for text in texts])
        starts = word_spans(data[: max(0, edges[-1] - 1)])[0]
        met = set()
        for table, (keys, owner, offset, wanted) in enumerate(self.tables):
            window, key, _, _ = self.walks.keys(data, starts, table, wanted)
            low, high = np.searchsorted(keys, key), np.searchsorted(keys, key, side="right")
            hits = np.repeat(np.arange(len(key)), high - low)
            entry = np.arange(len(hits)) - np.repeat(np.cumsum(high - low) - high, high - low)
            start = starts[window[hits]]
            text = np.searchsorted(edges, start, side="right") - 1
            # Places some characters apart are one place: the check looks around.
            place = (start - edges[text] - offset[entry]) // 32
            met.update(zip(text.tolist(), owner[entry].tolist(), place.tolist(), strict=True))
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for text, item, place in sorted(met):
            size = len(self.texts[item])
            most = int(MAX_DIFFERENCE * size)
            start = max(0, 32 * place - most)
            distance = edit_distance(self.texts[item], texts[text][start : 32 * place + 32 + size + most], most)
            if distance <= most and distance < best.get((text, item), (most + 1, 0))[0]:
                best[text, item] = distance, start
        if len(self.short):
            for number, text in enumerate(texts):
                for end, same in self.short.iter(f" {text.decode('latin-1')} "):
                    for item in same:
                        best.setdefault((number, item), (0, end - len(self.texts[item]) - 1))
        for (text, item), (distance, start) in best.items():
            yield text, item, start, distance


def find_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Every item of ``items`` (item_id, text) that a row of ``docs`` (doc_id, text) holds.

    Returns doc_id, item_id, start (about where it begins in the plain text),
    distance and similarity (1 less edits per character), one row per document
    and item, with at least 0.8 similarity.  Texts are compared in lower case and
    with single spaces.  Null and empty texts hold nothing.  Items too short for a single
    walk (some ten words) are found where a document has them unchanged, as whole words.
    """
    items = items.select(F.col("item_id").cast("long"), "text").where("text is not null")
    rounds = int((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES + 1)
    found = None
    for part in range(rounds):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == part).orderBy("item_id", "text").collect()  # about ITEM_BYTES
        shared = docs.sparkSession.sparkContext.broadcast(([row[0] for row in rows], [plain(row[1]) for row in rows]))

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            index = Items(*shared.value)
            for batch in batches:
                texts = [plain(text) for text in batch["text"]]
                cuts = np.flatnonzero(np.diff(np.cumsum([len(text) for text in texts]) // TEXT_BYTES)) + 1
                for group in np.split(np.arange(len(texts)), cuts):
                    hits = list(index.search([texts[i] for i in group])) if len(group) else []
                    yield pd.DataFrame(
                        [(batch["doc_id"].iloc[group[text]], index.ids[item], start, distance, 1 - distance / len(index.texts[item])) for text, item, start, distance in hits],
                        columns=["doc_id", "item_id", "start", "distance", "similarity"],
                    )

        hits = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInPandas(search, FOUND)
        found = hits if found is None else found.unionByName(hits)
    return found


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item in every document that holds it."""
    return find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
