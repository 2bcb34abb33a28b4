"""Join helper that lets Spark know the size of a computed side before it plans the join."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quire.session import scratch_path


def measured(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the session's shared checkpoint folder and read it back.

    Spark knows the size of files in bytes when it plans, so a join broadcasts the rows if they are below
    ``spark.sql.autoBroadcastJoinThreshold`` and shuffles otherwise, without a hint.
    """
    path = scratch_path(df.sparkSession, "measured")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
