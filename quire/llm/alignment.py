"""Alignment of two tokenizers: which tokens of one cover which tokens of the other.

Both cut the same bytes.  Places where both end a token are cuts; the tokens between two
neighbouring cuts form a group.  Cuts are found by divide and conquer: from the middle
of an interval outwards, a bisect looks for an end that both have, and either
side is searched on its own; an interval without such an end is a group.

A space after a visible character starts a token in both, so texts are
aligned word by word, and a word seen before is looked up.  The new words of a text
are encoded together.
"""

from __future__ import annotations

import os
import re
from array import array
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.packing import byte_letters
from quire.llm.pieces import LATIN, blocks, read_model, slices, uncollected, vocabulary
from quire.llm.tables import stored
from quire.sources.parquet import read_table

# Letters, or else anything up to a space or line end, with the white space before it.
WORDS = re.compile(rf"\s*[{LATIN}]+(?=[ \n,.;:!?])|\s*\S+(?:[^\S \n]\s*\S*)*|\s+")
LETTERS = re.compile(f" ?[{LATIN}]+")
CACHED_WORDS = 300_000
CACHED_LENGTH = 40
BATCH_ROWS = 500  # aligned texts are several times as large as the texts
BROADCAST_PAIRS = 1_000_000  # about 40 MB
ALIGNED = pa.struct(
    [
        ("n_a", pa.int64()),
        ("n_b", pa.int64()),
        ("n_groups", pa.int64()),
        ("groups", pa.string()),
        ("links", pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("times", pa.int32())]))),
    ]
)
ALIGNED_DDL = "n_a bigint, n_b bigint, n_groups bigint, groups string, links array<struct<a: int, b: int, times: int>>"


def shared_groups(one: list[int], other: list[int]) -> list[tuple[int, int, int, int]]:
    """Groups as (first, past-the-end) token of both sides, in order.

    ``one`` and ``other`` are the ascending end offsets of the tokens; the last ends are equal.
    """
    groups, open_intervals = [], [(0, len(one), 0, len(other))]
    while open_intervals:
        low, high, other_low, other_high = open_intervals.pop()
        if high - low == 1 or other_high - other_low == 1:
            groups.append((low, high, other_low, other_high))
            continue
        middle = (low + high - 1) // 2
        for at in chain(range(middle, high - 1), range(middle - 1, low - 1, -1)):
            end = one[at]
            match = bisect_left(other, end, other_low, other_high - 1)
            if match < other_high - 1 and other[match] == end:
                open_intervals.append((at + 1, high, match + 1, other_high))
                open_intervals.append((low, at + 1, other_low, match + 1))
                break
        else:
            groups.append((low, high, other_low, other_high))
    return groups


class AlignedWords(dict):
    """For every word its groups as text, its linked id pairs and its number of first tokens.

    None stands for a word whose tokens do not give back its bytes.
    """

    def __init__(self, byte_bpe: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        super().__init__()
        self.first = Tokenizer.from_str(byte_bpe)
        self.first.encode_special_tokens = True  # their strings in a text are plain text
        letters = {chr(letter): byte for byte, letter in byte_letters().items()}
        tokens = {n: token for token, n in self.first.get_vocab().items()}
        self.first_bytes = [bytes(letters.get(c, 0) for c in tokens.get(n, "")) for n in range(max(tokens) + 1)]
        self.second = vocabulary(piece_model)
        self.second_encoder = SentencePieceProcessor(model_proto=piece_model)
        self.letters = {byte: letter for letter, byte in letters.items()}

    def first_ids(self, word: str) -> list[int]:
        if LETTERS.fullmatch(word):  # not cut any further before merging
            letters = word.replace(" ", self.letters[32]) if word.isascii() else "".join(map(self.letters.__getitem__, word.encode()))
            return [token.id for token in self.first.model.tokenize(letters)]
        return self.first.encode(word, add_special_tokens=False).ids

    def learn(self, words: list[str]) -> None:
        """Align the new ones of ``words``; odd and long ones are left to lookups.

        The second tokenizer puts a space in front.  It is the word's own, or a token by itself before a line end.
        """
        new = {word for word in words if word not in self}
        spaced = [word for word in new if word[0] == " " and 1 < len(word) <= CACHED_LENGTH]
        lines = [word for word in new if word[0] == "\n" and len(word) <= CACHED_LENGTH]
        found = self.second_encoder.encode([word[1:] for word in spaced] + lines, num_threads=1)
        for word, others in zip(spaced, found):
            self[word] = self.aligned(word, self.first_ids(word), others)
        for word, others in zip(lines, found[len(spaced) :]):
            self[word] = self.aligned(word, self.first_ids(word), others[1:])

    def __missing__(self, word: str) -> tuple[str, bytes, int] | None:
        others = np.frombuffer(self.second.part_ids(word), dtype=np.int32).tolist()
        found = self.aligned(word, self.first_ids(word), others)
        if len(word) <= CACHED_LENGTH:
            self[word] = found
        return found

    def aligned(self, word: str, ids: list[int], others: list[int]) -> tuple[str, bytes, int] | None:
        """The entry of a word with these ids by either tokenizer."""
        parts, other_parts = list(map(self.first_bytes.__getitem__, ids)), list(map(self.second.surfaces.__getitem__, others))
        if not b"".join(parts) == b"".join(other_parts) == word.encode():
            return None
        if parts == other_parts:
            # Both cut the word alike, so every token is a group with its like.
            groups, links = [f"{one}|{other}" for one, other in zip(ids, others)], [one << 32 | other for one, other in zip(ids, others)]
            return ";".join(groups), array("q", links).tobytes(), len(ids)
        groups, links = [], []
        ends, other_ends = list(accumulate(map(len, parts))), list(accumulate(map(len, other_parts)))
        for low, high, other_low, other_high in shared_groups(ends, other_ends):
            one, other = ids[low], others[other_low]
            links.append(one << 32 | other)
            if high - low == other_high - other_low == 1:
                groups.append(f"{one}|{other}")
                continue
            groups.append(f"{','.join(map(str, ids[low:high]))}|{','.join(map(str, others[other_low:other_high]))}")
            # Inside a group no ends are equal, and each of them starts one more overlap.
            while low < high - 1 or other_low < other_high - 1:
                if ends[low] < other_ends[other_low]:
                    low += 1
                else:
                    other_low += 1
                links.append(ids[low] << 32 | others[other_low])
        return ";".join(groups), array("q", links).tobytes(), len(ids)

    def align(self, text: str) -> dict:
        """The columns of ``ALIGNED`` for one text; it has no tokens if either tokenizer changes it."""
        groups, links, n_a = [], [], 0
        for block in blocks(" " + text if text else ""):
            if len(self) > CACHED_WORDS:
                # Words seen early are the frequent ones; the later half goes.
                for word in list(self)[CACHED_WORDS // 2 :]:
                    del self[word]
            words = WORDS.findall(block)
            self.learn(words)
            found = list(map(self.__getitem__, words))
            if None in found:
                return {"n_a": 0, "n_b": 0, "n_groups": 0, "groups": "", "links": np.empty(0, np.int64)}
            groups.append(";".join([word[0] for word in found]))
            links.append(b"".join([word[1] for word in found]))
            n_a += sum([word[2] for word in found])
        joined, pairs = ";".join(groups), np.frombuffer(b"".join(links), dtype=np.int64)
        n_groups = joined.count(";") + 1 if joined else 0
        # Inside a group, every end but the last starts one more overlap.
        return {"n_a": n_a, "n_b": len(pairs) + n_groups - n_a, "n_groups": n_groups, "groups": joined, "links": pairs}


@cache
def aligned_words(byte_bpe: str, piece_model: bytes) -> AlignedWords:
    """The words aligned so far, kept in every Python worker."""
    return AlignedWords(byte_bpe, piece_model)


def aligner(byte_bpe: str, piece_model: bytes) -> Callable[[Column | str], Column]:
    """A column function from text to its alignment.

    The struct has ``n_a``, ``n_b`` and ``n_groups``, the ``groups`` as text (``a1,a2|b1;a3|b2``)
    and ``links``, each different pair of overlapping tokens with how often it occurs.  Null and
    empty texts, and texts that a tokenizer changes, have no tokens.
    """

    @F.arrow_udf(ALIGNED_DDL)
    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = aligned_words(byte_bpe, piece_model)
        for texts in slices(batches, BATCH_ROWS):
            with uncollected():
                rows = [known.align(text.as_py() or "") for text in texts]
            links = [np.unique(row["links"], return_counts=True) for row in rows]
            pairs = np.concatenate([np.empty(0, np.int64), *[found for found, _ in links]])
            times = np.concatenate([np.empty(0, np.int64), *[n for _, n in links]])
            columns = [(pairs >> 32).astype(np.int32), pairs.astype(np.int32), times.astype(np.int32)]
            items = pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(ALIGNED.field("links").type.value_type))
            ends = np.cumsum([0, *[len(found) for found, _ in links]], dtype=np.int32)
            plain = [pa.array([row[field.name] for row in rows], field.type) for field in list(ALIGNED)[:-1]]
            yield pa.StructArray.from_arrays([*plain, pa.ListArray.from_arrays(ends, items)], fields=list(ALIGNED))

    return align


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Adds ``n_links``, ``n_best`` and ``count_sum`` to rows with ``links``, in whose place they stand.

    A pair's count is the number of rows that hold it.  ``n_best`` is the number of links whose
    count is the highest of their first token, ``count_sum`` the sum of counts over all links.
    """
    aligned = stored(aligned.withColumn("__row", F.monotonically_increasing_id()), "aligned")
    links = aligned.select("__row", F.inline("links"))
    counts = stored(links.groupBy("a", "b").agg(F.count(F.lit(1)).alias("rows")), "link-counts")
    highest = counts.groupBy("a").agg(F.max("rows").alias("highest"))
    judged = counts.join(highest, "a").select("a", "b", "rows", (F.col("rows") == F.col("highest")).alias("best"))
    if counts.count() <= BROADCAST_PAIRS:
        judged = F.broadcast(judged)
    totals = links.join(judged, ["a", "b"]).groupBy("__row").agg(
        F.sum("times").alias("n_links"),
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("rows")).alias("count_sum"),
    )
    sums = ["n_links", "n_best", "count_sum"]
    joined = aligned.drop("links").join(totals, "__row", "left")
    return joined.withColumns({name: F.coalesce(name, F.lit(0)).cast("long") for name in sums}).drop("__row")


def read_byte_bpe(path: str | None = None) -> str:
    """The byte-level tokenizer's JSON; ``path`` defaults to ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document."""
    align = aligner(read_byte_bpe(), read_model())
    found = read_table(spark, data_dir, "documents").select("doc_id", align("text").alias("found")).select("doc_id", "found.*")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    counted = with_link_counts(found.withColumn("groups_sha256", digest).drop("groups"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
