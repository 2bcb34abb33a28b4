"""A training corpus from raw documents, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns what it keeps, with the
columns of ``docs``; the last returns the packed sequences.  ``run`` stores
every stage's result in the shared checkpoint folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm import decontamination, language, packing, simhash, suffixes
from quire.llm.tables import stored
from quire.sources.parquet import read_table


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a language: null texts and texts without letters."""
    model = language.fit_languages(docs.where(~language.held_out()))
    found = language.predicted_language(docs, model)
    return docs.withColumn("__lang", found["lang_pred"]).where(F.col("__lang") != language.UNDETERMINED).drop("__lang")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group, that with the smallest doc_id.

    Ids may repeat or be null, so rows are told apart by id and text; of rows equal in both, one stays.
    """
    key = F.xxhash64("doc_id", "text")
    groups = simhash.near_duplicates(docs.select(key.alias("doc_id"), "text")).select(F.col("doc_id").alias("__key"), "component_id")
    ids = docs.select(key.alias("__key"), F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", key.alias("key")).alias("row"))
    members = groups.distinct().join(ids, "__key")
    first = stored(members.groupBy("component_id").agg(F.min("row").alias("row")), "group-firsts")
    keyed = docs.withColumn("__key", key)
    kept = keyed.join(first.select(F.col("row.key").alias("__key")), "__key", "left_semi")
    repeated = members.groupBy("__key").count().where("count > 1").select("__key")
    if not repeated.isEmpty():
        kept = kept.join(repeated, "__key", "left_anti").unionByName(kept.join(repeated, "__key", "left_semi").dropDuplicates(["__key"]))
    return kept.select(docs.columns)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut strings that an earlier document has; documents with nothing left go."""
    kept = suffixes.without_repeats(docs).where("n_removed > 0")
    # A cut may split a character; its stray bytes are dropped.
    text = F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "\ufffd", "")
    changed = kept.select(F.col("doc_id").alias("__id"), F.col("text_sha256").alias("__digest"), text.alias("__kept")).dropDuplicates(["__id", "__digest"])
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.sha2("text", 256) == F.col("__digest"))
    joined = docs.join(changed, same, "left").withColumn("text", F.coalesce("__kept", "text"))
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.when(F.col("__kept").isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return joined.where("text is null or trim(text) != ''").select(docs.columns)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, also an edited one."""
    found = decontamination.find_items(docs, read_table(spark, data_dir, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into sequences of at most 4096 tokens."""
    return packing.pack_documents(docs, packing.read_tokenizer())


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_strings", cut_repeated_strings),
    ("benchmark_items", drop_benchmark_items),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, over the table ``documents`` of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
