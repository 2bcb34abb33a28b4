"""Running word counts over a stream of text-file records.

Records (``line_id, path, line_no, value``) land as Parquet files; each
micro-batch is cut into lines and tokens exactly as the batch word count
does, and adds its counts to the stored table once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quire.operators.words import record_lines, word_count
from quire.plans import snapshots
from quire.plans.word_count import add_counts, current_counts
from quire.streaming.ratings import MAX_FILES, start

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)


def start_word_count(
    spark: SparkSession,
    landing: str,
    store: str,
    checkpoint: str,
    trigger_once: bool = True,
    max_files_per_trigger: int = MAX_FILES,
) -> StreamingQuery:
    """Keep the word counts of all records below ``landing`` in ``store``."""

    def add(batch: DataFrame, batch_id: int) -> None:
        counts = word_count(record_lines(batch, keep=()))
        snapshots.merge_batch(batch.sparkSession, store, counts, str(batch_id), add_counts)

    records = spark.readStream.schema(RECORD_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
    writer = records.parquet(landing).writeStream.option("checkpointLocation", checkpoint)
    return start(writer.foreachBatch(add), trigger_once)


def read_counts(spark: SparkSession, store: str) -> DataFrame:
    """``word, n`` of all batches so far."""
    return current_counts(spark, snapshots.state(spark, store))
