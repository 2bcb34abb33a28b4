"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of a bounded sample of labelled texts per
language; the table of log probabilities (buckets by languages) is broadcast,
and whole batches of texts are scored in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.sources.parquet import read_table

ORDERS = (1, 2, 3)
BUCKETS = 1 << 15
TRAINING_TEXTS = 20_000
CHARS_AT_ONCE = 1 << 18
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_probs: np.ndarray  # BUCKETS rows, one column per language
    priors: np.ndarray


def ngram_buckets(chars: np.ndarray) -> Iterator[np.ndarray]:
    """Hashed buckets of the n-grams that start at each character, one array per order."""
    mixed = chars.astype(np.uint32) * np.uint32(0x9E3779B1)
    rolling = np.zeros(len(chars), dtype=np.uint32)
    for order in range(1, max(ORDERS) + 1):
        n = len(chars) - order + 1
        if n <= 0:
            return
        rolling = (rolling[:n] ^ mixed[order - 1 :]) * np.uint32(0x85EBCA6B) + np.uint32(order)
        if order in ORDERS:
            yield (rolling >> np.uint32(17)).astype(np.int32)


def characters(text: str) -> np.ndarray:
    """Code points of the lower-cased text between spaces, so words have edges."""
    return np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), dtype="<u4")


def ngram_counts(text: str) -> np.ndarray:
    """How often each bucket occurs in a whole text of any length."""
    counts = np.zeros(BUCKETS)
    chars = characters(text)
    for at in range(0, len(chars), CHARS_AT_ONCE):
        # Each part starts where the last one's n-grams end.
        for order, buckets in zip(ORDERS, ngram_buckets(chars[at : at + CHARS_AT_ONCE + max(ORDERS) - 1]), strict=False):
            counts += np.bincount(buckets[: min(CHARS_AT_ONCE, len(chars) - at - order + 1)], minlength=BUCKETS)
    return counts


def fit_languages(labelled: DataFrame, max_texts: int = TRAINING_TEXTS) -> LanguageModel:
    """Learn from rows of (text, lang); rows without either are left out.

    Above ``max_texts`` rows, an evenly spread sample of about that many is
    used, chosen by a hash of the text.
    """
    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    n = rows.count()
    if n > max_texts:
        rows = rows.where(F.shiftrightunsigned(F.xxhash64("text"), 1) < (max_texts << 63) // n)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        texts: dict[str, int] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"], strict=True):
                sums[lang] = sums.get(lang, 0) + ngram_counts(text)
                texts[lang] = texts.get(lang, 0) + 1
        for lang, counts in sums.items():
            used = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "bucket": used, "n": counts[used]})
            yield pd.DataFrame({"lang": [lang], "bucket": [-1], "n": [float(texts[lang])]})

    # At most one row per language and bucket, whatever the sample.
    table = rows.mapInPandas(count, "lang string, bucket long, n double").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(table["lang"].unique())
    counts = np.zeros((BUCKETS + 1, len(languages)))
    counts[table["bucket"], [languages.index(x) for x in table["lang"]]] = table["n"]
    grams, texts = counts[:-1] + 0.5, counts[-1]
    return LanguageModel(languages, np.log(grams / grams.sum(axis=0)).astype(np.float32), np.log(texts / max(1, texts.sum())))


def score_texts(texts: list[str], model: LanguageModel) -> np.ndarray:
    """Posterior probability of each language (columns) for each text (rows)."""
    totals = np.zeros((len(texts), len(model.languages)))
    # Short texts share one array; the spaces between them are n-gram edges, too.
    start = 0
    while start < len(texts):
        end, size = start, 0
        while end < len(texts) and (end == start or size + len(texts[end]) < CHARS_AT_ONCE):
            size += len(texts[end]) + 2
            end += 1
        if size > 2 * CHARS_AT_ONCE:
            totals[start] = ngram_counts(texts[start]) @ model.log_probs
        else:
            parts = [characters(text) for text in texts[start:end]]
            edges = np.cumsum([0] + [len(part) for part in parts])
            chars = np.concatenate(parts)
            for order, buckets in zip(ORDERS, ngram_buckets(chars), strict=False):
                for column in range(len(model.languages)):
                    sums = np.concatenate([[0.0], np.cumsum(model.log_probs[:, column].take(buckets), dtype=np.float64)])
                    last = np.maximum(edges[1:] - order + 1, edges[:-1])
                    totals[start:end, column] += sums[last] - sums[edges[:-1]]
        start = end
    totals += model.priors
    odds = np.exp(totals - totals.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def predicted_language(docs: DataFrame, model: LanguageModel) -> Column:
    """Column (lang_pred, score) for the ``text`` column of ``docs``.

    A text that is null or has no letter, or any text when nothing could be
    learned, is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        learned = shared.value
        for texts in batches:
            if not learned.languages or not len(texts):
                yield pd.DataFrame({"lang_pred": [UNDETERMINED] * len(texts), "score": 0.0})
                continue
            chances = score_texts(texts.tolist(), learned)
            best = chances.argmax(axis=1)
            yield pd.DataFrame({"lang_pred": np.array(learned.languages, dtype=object)[best], "score": chances.max(axis=1)})

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    unknown = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    return F.when(has_letter, predict(F.coalesce(F.col("text"), F.lit("")))).otherwise(unknown)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of all documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from those not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_languages(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), predicted_language(docs, model).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
