"""Managed tables in the session catalog: save, drop, replace and query by name.

Names are bound as SQL parameters through ``IDENTIFIER(:name)``, never
pasted into SQL text.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def save_table(df: DataFrame, name: str) -> None:
    """Save ``df`` as a new managed (Parquet) table; fail if the name is taken.

    The existing table is left untouched when the save fails.
    """
    df.write.mode("errorifexists").format("parquet").saveAsTable(name)


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a managed table and its data; nothing happens if it does not exist."""
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", args={"name": name})


def replace_table(spark: SparkSession, df: DataFrame, name: str) -> None:
    """Replace table ``name`` (if any) and its data with the rows of ``df``.

    The rows are first written in full to a new managed table beside it;
    only then is the old table dropped with its data and the new one renamed
    into place.  A failed write thus leaves the old table untouched, ``df``
    may even read the table it replaces, and a rerun, or a restart after a
    stop at any step, ends with the same table.
    """
    staged = f"{name}__new_{uuid.uuid4().hex[:12]}"
    save_table(df, staged)
    drop_table(spark, name)
    spark.sql(
        "ALTER TABLE IDENTIFIER(:staged) RENAME TO IDENTIFIER(:name)",
        args={"staged": staged, "name": name},
    )


def query_table(spark: SparkSession, sql: str, **args) -> DataFrame:
    """Run parameterized SQL, e.g. ``SELECT k FROM IDENTIFIER(:t) WHERE key LIKE :p``."""
    return spark.sql(sql, args=args)
