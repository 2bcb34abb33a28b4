"""Document fingerprints by one-permutation MinHash.

Each shingle of five words is hashed once; the hash's high bits choose a bin
and every bin keeps its smallest hash.  Empty bins borrow from a bin that a
fixed hash of (bin, attempt) finds, so two texts borrow alike (optimal
densification).  Only the low byte of every bin is stored, and the likeness of
two fingerprints is corrected for bytes that agree by chance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.shingles import mixed, shingle_hashes, word_hashes
from quire.sources.parquet import read_table

BINS = 256
BIN_BITS = 8
STORED_BITS = 8
ATTEMPTS = 256  # of an empty bin, tried together
DOCUMENTS_PER_RANGE = 5_000
MAX_RANGES = 100_000
BEFORE_ALL = -(1 << 63)


@cache
def donors(block: int) -> np.ndarray:
    """The bins that each empty bin (column) looks at in the attempts (rows) of one block, in order."""
    numbers = np.arange(BINS * ATTEMPTS, dtype=np.uint64) + np.uint64(BINS * ATTEMPTS * block + 1)
    return (mixed(numbers) >> np.uint64(64 - BIN_BITS)).astype(np.uint8).reshape(ATTEMPTS, BINS)


def fingerprint(text: bytes) -> np.ndarray:
    """One stored byte per bin for a whole UTF-8 text; a text without words has one of its own."""
    hashes = np.sort(shingle_hashes(word_hashes(text)[2]))
    edges = np.searchsorted(hashes, np.arange(BINS, dtype=np.uint64) << np.uint64(64 - BIN_BITS))
    filled = np.diff(edges, append=len(hashes)) > 0
    low = np.zeros(BINS, dtype=np.uint8)
    low[filled] = (hashes[edges[filled]] & np.uint64((1 << STORED_BITS) - 1)).astype(np.uint8)
    empty, block = np.flatnonzero(~filled), 0
    while len(empty):
        sources = donors(block)[:, empty]
        full = filled[sources]
        found = full.any(axis=0)
        low[empty[found]] = low[sources[full.argmax(axis=0), np.arange(len(empty))][found]]
        empty, block = empty[~found], block + 1
    return low


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Estimated share of common shingles, from 0 to 1."""
    chance = 2.0**-STORED_BITS
    return max(0.0, (float(np.mean(one == other)) - chance) / (1 - chance))


def with_following(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` in runs of ascending doc_id, each run closed by the row that follows it.

    Adds ``run`` and ``borrowed`` (true for the closing copy).  The last
    document is followed by the first.  Documents are split into runs at
    quantiles of their ids, so each text is shuffled once and no task sorts
    more than its share.  Rows without a doc_id come before all others.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.col("doc_id"), F.lit(BEFORE_ALL)).alias("place"))
    ranges = min(MAX_RANGES, rows.count() // DOCUMENTS_PER_RANGE + 1)
    cuts = rows.agg(F.percentile_approx("place", [n / ranges for n in range(1, ranges)] or [0.5], 10 * ranges + 1000)).first()[0]
    bounds = np.unique(np.array(cuts or [], dtype=np.int64))

    @F.pandas_udf("int")
    def run_of(places: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, places)).astype("int32")

    rows = rows.withColumn("run", run_of("place"))
    firsts = rows.groupBy("run").agg(F.min("place").alias("place")).orderBy("run").toPandas()  # one row per run
    closes = dict(zip(firsts["place"], np.roll(firsts["run"], 1), strict=True))

    @F.pandas_udf("int")
    def closed_run(places: pd.Series) -> pd.Series:
        return places.map(closes).astype("Int32")

    copies = F.array(
        F.struct("run", F.lit(False).alias("borrowed")),
        F.struct(closed_run("place").alias("run"), F.lit(True).alias("borrowed")),
    )
    copies = F.filter(copies, lambda copy: copy["run"].isNotNull())
    return (
        rows.select("doc_id", "place", "text", F.explode(copies).alias("copy"))
        .select("doc_id", "place", "text", "copy.*")
        .repartition("run")
        .sortWithinPartitions("run", "borrowed", "place", "text")
    )


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and its text with the second half replaced.

    The last half of a text's code points gives way to as many (or all) from
    the start of the next document by ascending doc_id.  Returns doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and
    near_next, one row per row of ``docs``.  A null text counts as empty;
    rows of equal doc_id follow each other by text.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before: tuple | None = None
        for batch in batches:
            rows = []
            for doc_id, text, run, borrowed in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                own = fingerprint(text.encode())
                if before and before[2] == run and not before[3]:
                    last_id, last, _, _, last_own = before
                    half = len(last) // 2
                    edited = (last[: len(last) - half] + text[:half]).encode()
                    changed = fingerprint(edited)
                    rows.append(
                        (last_id, len(last), hashlib.sha256(edited).hexdigest(), last_own.tobytes().hex(),
                         changed.tobytes().hex(), likeness(last_own, changed), likeness(last_own, own))
                    )
                before = (doc_id, text, run, borrowed, own)
            columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=True)], names=list(kinds))

    kinds = {
        "doc_id": pa.int64(), "n_chars": pa.int64(), "edited_sha256": pa.string(), "fingerprint": pa.string(),
        "edited_fingerprint": pa.string(), "near_edited": pa.float64(), "near_next": pa.float64(),
    }
    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double"
    )
    return with_following(docs).select("doc_id", "text", "run", "borrowed").mapInArrow(compare, schema)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with their edited texts and neighbours."""
    return compare_with_edits(read_table(spark, data_dir, "documents"))
