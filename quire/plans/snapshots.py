"""Merge-on-read tables whose merges may be rerun or restarted.

Every merge writes a new folder ``parts/<seq>-<attempt>/`` with ``rows`` (the
aggregate of what it merged) and ``units`` (the files or batches it covers), then
commits it with one row in one file of ``log/``.  A merge that stops earlier leaves
an unused folder and is redone.  Readers combine the newest base with the deltas
after it; once these pile up, they are folded into a new base.  Nothing is
overwritten or deleted.  A store takes one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DELTA = "delta"
BASE = "base"
MAX_DELTAS = 8
LOG_SCHEMA = "seq bigint, kind string, folder string"


@dataclass
class StoreState:
    """The newest base of a store and the deltas after it: ``(seq, kind, folder)``."""

    parts: list[tuple[int, str, str]]

    @property
    def next_seq(self) -> int:
        return max((seq for seq, _, _ in self.parts), default=-1) + 1

    @property
    def folders(self) -> list[str]:
        return [folder for _, _, folder in self.parts]

    @property
    def pending_deltas(self) -> int:
        return sum(kind == DELTA for _, kind, _ in self.parts)


def state(spark: SparkSession, store: str) -> StoreState:
    """The committed parts that readers need, at most ``MAX_DELTAS`` and a few."""
    try:
        log = spark.read.schema(LOG_SCHEMA).parquet(f"{store}/log")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return StoreState([])
    base = log.where(F.col("kind") == BASE).agg(F.max("seq")).first()[0]
    live = log if base is None else log.where(F.col("seq") >= base)
    return StoreState(sorted((r.seq, r.kind, r.folder) for r in live.collect()))


def read_live(spark: SparkSession, current: StoreState) -> DataFrame | None:
    """The rows of the newest base and later deltas, not yet combined."""
    return spark.read.parquet(*[f"{f}/rows" for f in current.folders]) if current.parts else None


def merged_units(spark: SparkSession, current: StoreState) -> DataFrame:
    """``unit``: every file or batch merged so far."""
    if not current.parts:
        return spark.createDataFrame([], "unit string")
    return spark.read.schema("unit string").parquet(*[f"{f}/units" for f in current.folders])


def commit(
    spark: SparkSession, store: str, rows: DataFrame, kind: str, units: DataFrame, current: StoreState
) -> StoreState:
    """Write ``rows`` and their ``units``, then commit both with a single-row file."""
    seq = current.next_seq
    folder = f"{store}/parts/{seq}-{uuid.uuid4().hex}"
    rows.write.parquet(f"{folder}/rows")
    units.select("unit").write.parquet(f"{folder}/units")
    entry = (seq, kind, folder)
    spark.createDataFrame([entry], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{store}/log")
    return StoreState([entry] if kind == BASE else [*current.parts, entry])


def merge(
    spark: SparkSession,
    store: str,
    rows: DataFrame,
    units: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    current: StoreState,
    max_deltas: int = MAX_DELTAS,
) -> StoreState:
    """Commit ``rows`` as a delta, and fold the deltas into a base when there are many.

    ``combine`` turns rows of several parts into one row per key with the same columns.
    """
    current = commit(spark, store, rows, DELTA, units, current)
    if current.pending_deltas > max_deltas:
        table = combine(read_live(spark, current))
        current = commit(spark, store, table, BASE, merged_units(spark, current), current)
    return current


def merge_batch(
    spark: SparkSession,
    store: str,
    rows: DataFrame,
    batch: str,
    combine: Callable[[DataFrame], DataFrame],
    max_deltas: int = MAX_DELTAS,
) -> StoreState:
    """:func:`merge` for a batch with a name; one merged before changes nothing."""
    current = state(spark, store)
    if not merged_units(spark, current).where(F.col("unit") == batch).isEmpty():
        return current
    units = spark.createDataFrame([(batch,)], "unit string")
    return merge(spark, store, rows, units, combine, current, max_deltas)
