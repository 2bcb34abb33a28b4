"""Consistent-hash sharding with bounded loads.

Every shard owns many points of a hash ring, and a document belongs to the
first point at or after its own hash.  No shard takes more than its capacity:
documents that overflow a full shard go on clockwise to the next one with
room.  Capacities add up to the number of documents, so shard sizes differ by
one row at most, while a change of the shard count moves only the documents of
the new arcs and of the overflow.

Only ids, sizes and checksums are shuffled, never texts.  What the plan needs
from the corpus is one count per arc of the ring.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.tables import stored, with_rank
from quire.sources.parquet import read_table

POINTS_PER_SHARD = 128
PIECES = "arc int, first long, last long, shard int, slot0 long"


def ring(shards: int, points: int = POINTS_PER_SHARD) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all points in ascending order, and the shard that owns each."""
    placed = sorted(
        (int.from_bytes(hashlib.blake2b(f"{shard}/{point}".encode(), digest_size=8).digest(), "big", signed=True), shard)
        for shard in range(shards)
        for point in range(points)
    )
    return np.array([p for p, _ in placed], dtype=np.int64), np.array([s for _, s in placed])


def plan_arcs(counts: np.ndarray, owners: np.ndarray, shards: int) -> list[tuple[int, int, int, int, int]]:
    """Split every arc's documents among shards: (arc, first rank, last rank, shard, slot of the first).

    Owners take their own arcs' documents first, as long as there is room;
    what is left of an arc continues clockwise.
    """
    total = int(counts.sum())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    filled = [0] * shards
    pieces: list[tuple[int, int, int, int, int]] = []

    def put(arc: int, first: int, shard: int) -> int:
        n = min(int(counts[arc]) - first, room[shard] - filled[shard])
        if n > 0:
            pieces.append((arc, first, first + n - 1, shard, filled[shard]))
            filled[shard] += n
        return first + n

    reached = [put(arc, 0, int(owners[arc])) for arc in range(len(counts))]
    for arc, first in enumerate(reached):
        step = arc
        while first < counts[arc]:
            step = (step + 1) % len(counts)
            first = put(arc, first, int(owners[step]))
    return pieces


def shard_documents(docs: DataFrame, shards: int = 8, points: int = POINTS_PER_SHARD) -> DataFrame:
    """Put every row of ``docs`` (doc_id, text) into one of ``shards``.

    Returns doc_id, size (UTF-8 bytes of the text plus one; a null text has
    none), text_crc32, shard and slot, which numbers a shard's rows from 0.
    Repeated rows each get a slot of their own; rows without a doc_id share
    one place on the ring.  An empty table gives an empty result.
    """
    positions, owners = ring(shards, points)

    @F.pandas_udf("int")
    def arc_of(places: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for place in places:
            yield pd.Series(np.searchsorted(positions, place.to_numpy()) % len(positions)).astype("int32")

    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select("doc_id", (F.octet_length(text) + F.lit(1).cast("long")).alias("size"), F.crc32(text).alias("text_crc32"))
    rows = stored(rows.withColumn("arc", arc_of(F.xxhash64("doc_id"))), "shard-rows")
    counts = np.zeros(len(positions), dtype=np.int64)
    for arc, n in rows.groupBy("arc").count().collect():  # one row per arc of the ring
        counts[arc] = n

    ranked = with_rank(rows, "arc", F.xxhash64("doc_id"), ["doc_id", "size", "text_crc32"], int(counts.max()), "rank")
    pieces = docs.sparkSession.createDataFrame(plan_arcs(counts, owners, shards), PIECES)
    placed = ranked.join(F.broadcast(pieces), "arc").where(F.col("rank").between(F.col("first"), F.col("last")))
    return placed.select(
        "doc_id", "size", "text_crc32", "shard", (F.col("slot0") + F.col("rank") - F.col("first")).alias("slot")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards whose row counts differ by one at most."""
    placed = shard_documents(read_table(spark, data_dir, "documents"), shards=8)
    return placed.withColumns({"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")})
