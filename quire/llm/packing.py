"""Best-fit packing of tokenized documents into fixed-length sequences.

Documents are tokenized once; only their piece lengths are planned.  The plan
works on the histogram of lengths, from long to short, and puts as many pieces
of a length as it can into the fullest sequences that still take them.  Its
size depends on the number of different lengths, not on the number of
documents.  Pieces then take the planned places by joining on their rank
within their length.
"""

from __future__ import annotations

import bisect
import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.tables import stored, with_rank
from quire.sources.parquet import read_table

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
CACHED_WORDS = 600_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
RANKS = 1 << 48  # more than any length has pieces


def byte_letters() -> dict[int, int]:
    """The character that byte-level vocabularies write for each byte: itself if printable, else from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = sorted(set(range(256)).difference(printable))
    return {byte: byte for byte in printable} | {byte: 256 + n for n, byte in enumerate(others)}


class WordIds(dict):
    """Token ids of space-separated words, as little-endian unsigned 32-bit bytes.

    The tokenizer lower-cases and never joins text across white space, so a
    text's ids are those of its words in a row.  Repeated words, most of any
    text, are then looked up instead of being tokenized again.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.letters = byte_letters()

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if text.isalpha() and max(word) < 0xC9 and text.islower():
            # Lower-case Latin letters up to U+023F: nothing to normalize or split.
            ids = [token.id for token in self.model.tokenize(word.decode("latin-1").translate(self.letters))]
            found = struct.pack(f"<{len(ids)}I", *ids)
        elif word[-1:] in (b",", b".") and text[:-1].lower().isalpha():
            # A final comma or full stop after letters is a token of its own.  Lower case may
            # end in a combining mark, which would join it.
            found = self[word[:-1]] + self[word[-1:]]
        else:
            found = self.encode(text)
        self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def of(self, text: bytes) -> bytes:
        """The ids of a whole UTF-8 text."""
        if b"<|" in text:  # special tokens are only found in their own case
            return self.encode(text.decode())
        if len(self) > CACHED_WORDS:
            # Words seen early are the frequent ones; the later half goes.
            for word in list(self)[CACHED_WORDS // 2 :]:
                del self[word]
        return b"".join(map(self.__getitem__, text.lower().replace(b"\n", b" ").split(b" ")))


def token_pieces(docs: DataFrame, tokenizer_json: str, tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize whole texts and cut those longer than ``tokens`` into pieces of that length.

    A null text counts as empty; every document ends with one
    end-of-document id, so each has a piece.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(tokenizer_json)
        end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch[0].to_pylist(), batch[1], strict=True):
                ids = words.of(text.as_py() or b"") + end
                for piece, at in enumerate(range(0, len(ids), 4 * tokens)):
                    part = ids[at : at + 4 * tokens]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(cut, PIECES)


def plan_best_fit(counts: dict[int, int], tokens: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int]]:
    """Best fit over counts: (length, first rank, first sequence, offset).

    The pieces of a length from that rank up to the next entry's go one each
    into consecutive sequences, all at the same offset.  Open sequences are kept as
    runs of consecutive numbers with equal free space.
    """
    runs: dict[int, list[tuple[int, int]]] = {}  # free space: (first sequence, how many)
    spaces: list[int] = []  # the free spaces that runs has, ascending
    opened, plan = 0, []
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            fit = bisect.bisect_left(spaces, length)
            if fit < len(spaces):
                space = spaces[fit]
                first, n = runs[space].pop()
                if n > left:
                    runs[space].append((first + left, n - left))
                    n = left
                if not runs[space]:
                    del runs[space], spaces[fit]
            else:
                # As many new sequences as the rest fills, each with all it can hold.
                space, first, n = tokens, opened, -(-left // (tokens // length))
                opened += n
            plan.append((length, rank, first, tokens - space))
            rank, left = rank + n, left - n
            if space > length:
                if space - length not in runs:
                    runs[space - length] = []
                    bisect.insort(spaces, space - length)
                runs[space - length].append((first, n))
    return plan


def pack_documents(docs: DataFrame, tokenizer_json: str, tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all ``docs`` (doc_id, text) into as few sequences of ``tokens`` as best fit finds.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset.  Repeated rows are packed as often as they occur;
    an empty table gives an empty result.
    """
    pieces = stored(token_pieces(docs, tokenizer_json, tokens), "token-pieces")
    counts = dict(pieces.groupBy("length").count().collect())  # at most one row per possible length
    plan = np.array(sorted(plan_best_fit(counts, tokens)), dtype=np.int64).reshape(-1, 4)
    # The plan is bounded by the possible lengths, whatever the corpus size.
    shared = docs.sparkSession.sparkContext.broadcast(plan)

    @F.pandas_udf("sequence_id long, offset long")
    def planned(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        known = shared.value
        place = known[np.searchsorted(known[:, 0] * RANKS + known[:, 1], lengths * RANKS + ranks, side="right") - 1]
        return pd.DataFrame({"sequence_id": place[:, 2] + ranks.to_numpy() - place[:, 1], "offset": place[:, 3]})

    ranked = with_rank(
        pieces, "length", F.xxhash64("doc_id", "piece"), ["doc_id", "piece", "ids_crc32"], max(counts.values(), default=0), "rank"
    )
    placed = ranked.withColumn("place", planned("length", "rank"))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file's JSON, read where the job starts and sent along with it.

    ``path`` defaults to ``word_bpe_49k.json`` in the folder TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), read_tokenizer())
