"""Near-duplicate documents by SimHash and a binary trie self-join.

Equal fingerprints collapse to one first.  The others are read as paths of a
binary trie.  The join walks pairs of trie nodes from the root down, adds up
the bits in which their paths differ, and drops a pair as soon as no leaf
below it can be within the distance.

To spread the walk over tasks, the 64 bits are cut into blocks on a ring, one
more than the distance.  If two fingerprints differ in no more bits than that,
then from some block on, the first j blocks of the ring together never hold
more than their share of the differences, and so none in the first.  Every
fingerprint therefore enters one trie per starting block, and fingerprints
that share that block meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.components import connected, merged_labels
from quire.llm.tables import stored
from quire.sources.parquet import read_table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
HASHES_AT_ONCE = 1 << 16
PAIRS_AT_ONCE = 1 << 20
FINGERPRINTS_AT_ONCE = 1 << 20


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority of every bit over the XXH64 hashes of a whole text's word shingles; 0 without words."""
    words = text.lower().split()
    size = min(shingle_words, len(words))
    if not size:
        return 0
    spaced = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    slices = map(spaced.__getitem__, map(slice, starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist()))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, slices, repeat(HASH_SEED)), dtype=np.uint64, count=len(words) - size + 1)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), HASHES_AT_ONCE):
        bits = np.unpackbits(hashes[at : at + HASHES_AT_ONCE].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def ring_starts(distance: int) -> list[int]:
    """First bit, from the top, of each of distance + 1 nearly equal blocks."""
    return [round(64 * block / (distance + 1)) for block in range(distance + 1)]


def turned(values: np.ndarray, bits: int) -> np.ndarray:
    """Rotate 64-bit values to the left, so that bit ``bits`` from the top comes first."""
    return (values << np.uint64(bits)) | (values >> np.uint64(64 - bits)) if bits else values


def error_budgets(start: int, distance: int) -> list[int]:
    """Differing bits allowed among the first d bits of a trie that starts at block ``start``."""
    edges = ring_starts(distance)
    ends = sorted((edge - edges[start]) % 64 or 64 for edge in edges)
    return [0] + [
        (1 + sum(end < depth for end in ends)) * distance // (distance + 1) for depth in range(1, 65)
    ]


def trie_links(values: np.ndarray, budgets: list[int]) -> np.ndarray:
    """Component labels (index of the smallest member) of sorted, distinct 64-bit values.

    Values are linked if the bits in which they differ stay within
    ``budgets`` at every depth.  The walk is made for distance 1 first, then
    2, and so on; pairs of nodes whose leaves are one component already are
    left out, so that a dense group is not compared pair by pair.
    """
    labels = np.arange(len(values))
    for distance in range(1, budgets[-1] + 1):
        changes = np.flatnonzero(np.concatenate([labels[1:] != labels[:-1], [True]])) + 1
        same_until = changes[np.searchsorted(changes, np.arange(len(values)), side="right")]
        found: list[np.ndarray] = []
        # Node pairs: (start, end) of one node, of the other, and the bits that differ so far.
        waiting = [(0, np.array([[0], [len(values)], [0], [len(values)], [0]]))]
        while waiting:
            depth, pairs = waiting.pop()
            if pairs.shape[1] > PAIRS_AT_ONCE:
                half = pairs.shape[1] // 2
                waiting += [(depth, pairs[:, :half]), (depth, pairs[:, half:])]
                continue
            low, high, other_low, other_high, errors = pairs
            leaves = (high - low == 1) & (other_high - other_low == 1)
            ends = pairs[:, leaves]
            near = np.bitwise_count(values[ends[0]] ^ values[ends[2]]) <= distance
            found.append(ends[[0, 2]][:, near])
            one = (same_until[low] >= high) & (same_until[other_low] >= other_high) & (labels[low] == labels[other_low])
            low, high, other_low, other_high, errors = pairs[:, ~leaves & ~one]
            if not len(low):
                continue
            shift = np.uint64(63 - depth)
            middle = np.clip(np.searchsorted(values, ((values[low] >> shift) | np.uint64(1)) << shift), low, high)
            other_middle = np.clip(
                np.searchsorted(values, ((values[other_low] >> shift) | np.uint64(1)) << shift), other_low, other_high
            )
            itself = low == other_low
            below = np.concatenate(
                [
                    [low, middle, other_low, other_middle, errors],
                    [middle, high, other_middle, other_high, errors],
                    [low, middle, other_middle, other_high, errors + 1],
                    np.array([middle, high, other_low, other_middle, errors + 1])[:, ~itself],
                ],
                axis=1,
            )
            filled = (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= min(distance, budgets[depth + 1]))
            single = (below[0] == below[2]) & (below[1] - below[0] == 1)
            waiting.append((depth + 1, below[:, filled & ~single]))
        if found:
            labels = merged_labels(labels, *np.concatenate(found, axis=1))
    return labels


def fingerprint_links(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Links (one, other) that connect the ids of all fingerprints within ``distance`` bits.

    ``fingerprints`` has distinct values in ``fingerprint`` (long) and an
    ``id`` for each.
    """
    starts = ring_starts(distance)

    def turn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy().view(np.uint64)
            for start, bits in enumerate(starts):
                path = turned(values, bits)
                block = (path >> np.uint64(64 - min(np.diff([*starts, 64])))).astype(np.int64)
                yield pd.DataFrame({"start": start, "block": block, "path": path.view(np.int64), "id": batch["id"]})

    def walk(tries: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []

        def links() -> Iterator[pd.DataFrame]:
            for start, trie in pd.concat(held).groupby("start"):
                paths = trie["path"].to_numpy().view(np.uint64)
                order = np.argsort(paths)
                ids = trie["id"].to_numpy()[order]
                labels = trie_links(paths[order], error_budgets(start, distance))
                linked = labels != np.arange(len(labels))
                yield pd.DataFrame({"one": ids[linked], "other": ids[labels[linked]]})

        for batch in tries:
            # Rows come sorted by block; a full buffer is walked up to where its last block begins.
            held.append(batch)
            if sum(map(len, held)) > FINGERPRINTS_AT_ONCE:
                rows = pd.concat(held)
                last = (rows["start"] == rows["start"].iloc[-1]) & (rows["block"] == rows["block"].iloc[-1])
                if not last.all():
                    held[:] = [rows[~last]]
                    yield from links()
                held[:] = [rows[last]]
        if held:
            yield from links()

    tries = fingerprints.mapInPandas(turn, "start int, block long, path long, id long")
    return tries.repartition("start", "block").sortWithinPartitions("start", "block").mapInPandas(walk, "one long, other long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """Fingerprint and near-duplicate group of every row of ``docs`` (doc_id, text).

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id, the
    smallest doc_id that can be reached over fingerprints that differ in at
    most ``distance`` bits.  Texts that are null or have no words have
    fingerprint zero.  A row without a doc_id joins the group of equal
    fingerprints, if there is one, but links no others.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [simhash(text.as_py() or b"", shingle_words) for text in batch[1]]
            signed = np.array(values, dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(signed)], names=["doc_id", "fingerprint"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    rows = stored(texts.mapInArrow(digest, "doc_id long, fingerprint long"), "simhashes")
    firsts = rows.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    groups = connected(fingerprint_links(firsts, distance)).withColumnRenamed("node", "id")
    named = firsts.join(groups, "id", "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    shown = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return rows.join(named, "fingerprint", "left").select("doc_id", shown, "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
