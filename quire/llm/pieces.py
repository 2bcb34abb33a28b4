"""SentencePiece encoding and decoding with a BPE model, without merging whole words.

Merging pieces has one result for every prefix of a text, so each prefix has one
last piece.  Two pieces may stand side by side if merging their characters alone gives
the two back.  From the start of a text, the longest piece that may follow the one
before it is taken; where none may, the piece before gives way to a shorter one.  A
place that was left this way is never tried again, so the time is linear in the text.
"""

from __future__ import annotations

import gc
import os
import re
from array import array
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.sources.parquet import read_table

SPACE = "▁"  # how the model writes a space
LATIN = "A-Za-zÀ-ÖØ-öø-ɏḀ-ỿ"
# No piece joins Latin letters with other characters, or anything with a space after it.
CHUNKS = re.compile(rf"\n| *[{LATIN}]+| *[^\n {LATIN}]+| +")
LATER_WORD = re.compile(r"(?<=\S) ")
BLOCK_CHARS = 1 << 20
BATCH_ROWS = 1000
CACHED_CHUNKS = 300_000
CACHED_LENGTH = 40
CACHED_PAIRS = 1 << 18
NEVER = -np.inf


def blocks(text: str) -> Iterator[str]:
    """``text`` in parts of about ``BLOCK_CHARS``, each but the first from a space after a visible character."""
    at = 0
    while at < len(text):
        cut = LATER_WORD.search(text, at + BLOCK_CHARS)
        end = cut.start() if cut else len(text)
        yield text[at:end]
        at = end


class Vocabulary(dict):
    """Ids of chunks of text, as native 32-bit integers in bytes; chunks seen before are looked up."""

    def __init__(self, model: bytes):
        super().__init__()
        reader = sentencepiece.SentencePieceProcessor(model_proto=model)
        everything = range(reader.get_piece_size())
        written = [reader.id_to_piece(n).replace(SPACE, " ") for n in everything]
        self.bytes = {int(written[n][3:5], 16): n for n in everything if reader.is_byte(n)}
        plain = [n for n in everything if not (reader.is_byte(n) or reader.is_control(n) or reader.is_unknown(n) or reader.is_unused(n))]
        self.ids = {written[n]: n for n in plain}
        self.scores = {written[n]: reader.get_score(n) for n in plain}
        if len(self.bytes) < 256 or any(CHUNKS.fullmatch(piece) is None for piece in self.ids):
            raise ValueError("the model must have a piece for every byte, and none across the borders of words")
        self.surfaces = [written[n].encode() if written[n] in self.ids else b"" for n in everything]
        for byte, n in self.bytes.items():
            self.surfaces[n] = bytes([byte])
        self.surfaces[reader.unk_id()] = " ⁇ ".encode()
        letters = set("".join(self.ids))
        self.unknown = re.compile(f"([^{re.escape(''.join(sorted(letters)))}])")
        # Pieces that can come out of merging, and all strings that begin one.
        usable = letters.union(piece for piece in self.ids if self.merged(piece) == [piece])
        self.starts = ahocorasick.Automaton()
        for piece in usable:
            self.starts.add_word(piece, True)
        self.most = max(map(len, usable))
        # The longest piece that begins each such string, and the next shorter one of each piece.
        self.longest: dict[str, str] = {}
        self.shorter: dict[str, str] = {}
        for piece in sorted(usable, key=len):
            for size in range(1, len(piece)):
                part = piece[:size]
                if part not in self.longest:
                    self.longest[part] = self.longest[part[:-1]]
            self.shorter[piece] = self.longest.get(piece[:-1], "")
            self.longest[piece] = piece
        self.may_follow = lru_cache(CACHED_PAIRS)(self.may_follow)

    def merged(self, text: str) -> list[str]:
        """The pieces left when the best-scored neighbours are joined, the leftmost first, as long as any can be."""
        parts, score = list(text), self.scores.get
        scores = [score(one + other, NEVER) for one, other in zip(parts, parts[1:])]
        while scores and (best := max(scores)) > NEVER:
            at = scores.index(best)
            parts[at] += parts.pop(at + 1)
            del scores[at]
            if at:
                scores[at - 1] = score(parts[at - 1] + parts[at], NEVER)
            if at < len(scores):
                scores[at] = score(parts[at] + parts[at + 1], NEVER)
        return parts

    def may_follow(self, piece: str, before: str) -> bool:
        return before + piece not in self.scores and self.merged(before + piece) == [before, piece]

    def split(self, chunk: str) -> list[str]:
        """The pieces of a chunk of known letters."""
        longest, shorter, common, may_follow = self.longest, self.shorter, self.starts.longest_prefix, self.may_follow
        found, before, at, size, left = [], "", 0, len(chunk), set()
        piece = longest[chunk[: common(chunk)]]
        while True:
            while piece and (at + len(piece) in left or (before and not may_follow(piece, before))):
                piece = shorter[piece]
            if piece:
                found.append(piece)
                at += len(piece)
                if at == size:
                    return found
                before, rest = piece, chunk[at : at + self.most]
                piece = longest[rest[: common(rest)]]
            else:
                left.add(at)
                piece = found.pop()
                at -= len(piece)
                before = found[-1] if found else ""

    def chunk_ids(self, chunk: str) -> list[int]:
        """The ids of one of the ``CHUNKS`` of a text."""
        if self.unknown.search(chunk):
            parts = [part for part in self.unknown.split(chunk) if part]
            if len(parts) > 1:
                return [n for part in parts for n in self.chunk_ids(part)]
            return [self.bytes[byte] for byte in chunk.encode()]
        return [self.ids[piece] if piece in self.ids else self.bytes[piece.encode()[0]] for piece in self.split(chunk)]

    def __missing__(self, chunk: str) -> bytes:
        ids = array("i", self.chunk_ids(chunk)).tobytes()
        if len(chunk) <= CACHED_LENGTH:
            self[chunk] = ids
        return ids

    def part_ids(self, part: str) -> bytes:
        """The ids of a part of a text that starts with its first character or a space after another character."""
        return b"".join(map(self.__getitem__, CHUNKS.findall(part.replace(SPACE, " "))))

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text, which gets a space in front unless it is empty."""
        found = []
        for block in blocks(" " + text if text else ""):
            if len(self) > CACHED_CHUNKS:
                # Chunks seen early are the frequent ones; the later half goes.
                for chunk in list(self)[CACHED_CHUNKS // 2 :]:
                    del self[chunk]
            found.append(self.part_ids(block))
        return np.frombuffer(b"".join(found), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids`` without the space that encoding put in front; stray bytes become U+FFFD."""
        return b"".join(map(self.surfaces.__getitem__, ids.tolist())).removeprefix(b" ").decode(errors="replace")


def slices(batches: Iterator[pa.Array], rows: int) -> Iterator[pa.Array]:
    """The batches in parts of at most ``rows``, so that results of long texts do not pile up in memory."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


@contextmanager
def uncollected() -> Iterator[None]:
    """Pause Python's search for reference cycles: the caches have none, and scanning them takes a third of the time."""
    was_on = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if was_on:
            gc.enable()


@cache
def vocabulary(model: bytes) -> Vocabulary:
    """The vocabulary of a model file, built once in every Python worker."""
    return Vocabulary(model)


def read_model(path: str | None = None) -> bytes:
    """A model file, read where the job starts and sent along with it.

    ``path`` defaults to ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encoder(model: bytes) -> Callable[[Column | str], Column]:
    """A column function from text to its ids (ARRAY<INT>); null and empty texts have none."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = vocabulary(model)
        for texts in slices(batches, BATCH_ROWS):
            with uncollected():
                ids = [known.encode(text.as_py() or "") for text in texts]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *ids]))

    return encode


def decoder(model: bytes) -> Callable[[Column | str], Column]:
    """A column function from ids to their text; null gives an empty text."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = vocabulary(model)
        for rows in slices(batches, BATCH_ROWS):
            yield pa.array([known.decode(row.values.to_numpy()) if row.is_valid else "" for row in rows], pa.string())

    return decode


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of ids of every document, with digests of the ids and of the text decoded from them.

    Repeated rows and ids are kept.
    """
    model = read_model()
    ids = read_table(spark, data_dir, "documents").select("doc_id", encoder(model)("text").alias("ids"))
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decoder(model)("ids"), 256).alias("decoded_sha256"),
    )
