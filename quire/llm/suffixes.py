"""Removal of byte strings that repeat across documents, by suffix arrays.

A byte goes if it lies in a string of ``MATCH`` bytes that also starts in an
earlier document.  Texts are never compared pair by pair:

1. Documents are dealt into shards of some megabytes.  Every window of
   ``MATCH`` bytes is keyed by the smallest hash among its ``GRAM``-byte
   strings, so equal windows have equal keys and neighbours mostly share one.
   Each shard sends its distinct keys to their buckets and hears which of them
   other shards have, too.
2. Only windows with a key that occurs in several documents go on.  A shard
   sends each different piece of such text once, however many of its documents
   hold it.
3. Buckets sort the pieces, key by key, in suffix arrays of bounded size and as
   deep as a window is long (Larsson and Sadakane's refinement).  Arrays that share
   a key are merged by binary search.  They answer with the windows that an
   earlier document has.
4. Shards mark and cut the covered bytes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.shingles import mixed
from quire.llm.tables import stored
from quire.sources.parquet import read_table

MATCH = 50
GRAM = 24
SHARD_BYTES = 8 << 20
BLOCK = 1 << 18
ARRAY_BYTES = 2 << 20
LAST = (1 << 63) - 1

# What shards send to buckets, what they hear back, and what they return.
SENT = {"bucket": pa.int32(), "shard": pa.int32(), "data": pa.binary(), "sizes": pa.binary(), "owners": pa.binary(), "pieces": pa.binary(), "keys": pa.binary()}
NOTES = {"shard": pa.int32(), "kind": pa.int32(), "doc_id": pa.int64(), "data": pa.binary()}
KEPT = {"doc_id": pa.int64(), "n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept": pa.binary(), "text_sha256": pa.string()}
SENT_SCHEMA = "bucket int, shard int, data binary, sizes binary, owners binary, pieces binary, keys binary"
NOTES_SCHEMA = "shard int, kind int, doc_id long, data binary"


def suffix_array(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Start positions of all suffixes in ascending order of their first ``depth`` bytes, and the rank of each start.

    Suffixes are ranked by their first 8 bytes; each round then up to doubles the
    length they are ranked by, using the rank of the suffix that begins further on,
    and looks only at ranks that several still share.  Suffixes with the same first
    ``depth`` bytes keep one rank.
    """
    n = len(data)
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    first = np.ndarray(n, dtype=">u8", buffer=padded, strides=(1,)).astype(np.uint64)
    order = np.argsort(first)
    starts = np.concatenate([[True], first[order[1:]] != first[order[:-1]]])
    rank = np.zeros(n + 1, dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(starts, np.arange(n), 0)) + 1
    open_ = np.flatnonzero(~(starts & np.append(starts[1:], True)))
    known = 8
    while len(open_) and known < depth:
        step = min(known, depth - known)
        members = order[open_]
        group = rank[members]
        ahead = members + step
        # A suffix that ends before that comes before its continuations.
        beyond = np.where(ahead <= n, rank[np.minimum(ahead, n)] + known, n - members)
        by = np.argsort((group << 32) | beyond)
        members, group, beyond = members[by], group[by], beyond[by]
        order[open_] = members
        new = np.concatenate([[True], (group[1:] != group[:-1]) | (beyond[1:] != beyond[:-1])])
        rank[members] = np.maximum.accumulate(np.where(new, open_, 0)) + 1
        open_ = open_[~(new & np.append(new[1:], True))]
        known += step
    return order, rank[:n]


def first_owners(pieces: list[bytes], owners: np.ndarray, keys: np.ndarray) -> list[np.ndarray]:
    """For every window of every piece, the smallest owner of an equal window.

    Equal windows only stand in pieces of one key.  Pieces are sorted in arrays of at most
    about ``ARRAY_BYTES``, key by key; where a key's pieces fill several arrays, the
    distinct windows of these are merged by binary search.
    """
    by_key = np.argsort(keys, kind="stable")
    sizes = np.array([len(pieces[i]) for i in by_key])
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // ARRAY_BYTES)) + 1
    arrays = []
    for group, size in zip(np.split(by_key, cuts), np.split(sizes, cuts), strict=True):
        data = np.frombuffer(b"".join(pieces[i] for i in group), dtype=np.uint8)
        order, rank = suffix_array(data, MATCH)
        ends = np.cumsum(size)
        piece_of = np.repeat(np.arange(len(group)), size)
        order = order[(np.arange(len(data)) + MATCH <= ends[piece_of])[order]]  # windows that end in their own piece
        ranks = rank[order]
        distinct = np.flatnonzero(np.concatenate([[True], ranks[1:] != ranks[:-1]]))
        least = np.minimum.reduceat(owners[group][piece_of[order]], distinct)
        numbers = np.zeros(len(data), dtype=np.int64)
        numbers[order] = np.repeat(np.arange(len(distinct)), np.diff(np.append(distinct, len(order))))
        arrays.append((group, data, order[distinct], least, numbers, ends))

    def windows(i: int) -> tuple[np.ndarray, np.ndarray]:
        _, data, starts, *_ = arrays[i]
        found = np.lib.stride_tricks.sliding_window_view(data, MATCH)[starts]
        return found, np.ascontiguousarray(found).view(f"S{MATCH}").ravel()

    shared = [(i, j) for i in range(len(arrays)) for j in range(i) if keys[arrays[j][0][-1]] == keys[arrays[i][0][0]]]
    # A window of three arrays may learn of its first owner through the second only, so all pairs meet again in reverse.
    for i, j in shared + shared[::-1]:
        (found, texts), (others, other_texts) = windows(i), windows(j)
        least, other_least = arrays[i][3], arrays[j][3]
        place = np.minimum(np.searchsorted(other_texts, texts), len(other_texts) - 1)
        same = np.flatnonzero((others[place] == found).all(axis=1))
        least[same] = other_least[place[same]] = np.minimum(least[same], other_least[place[same]])
    answers: list[np.ndarray] = [np.empty(0, dtype=np.int64)] * len(pieces)
    for group, _, _, least, numbers, ends in arrays:
        for piece, start, end in zip(group.tolist(), np.append(0, ends[:-1]), ends, strict=True):
            answers[piece] = least[numbers[start : end - MATCH + 1]]
    return answers


class Shard:
    """The documents of one shard in ascending order, and the runs of windows that share a key."""

    def __init__(self, table: pa.Table):
        ids = [LAST if i is None else i for i in table["doc_id"].to_pylist()]
        rows = sorted(zip(ids, table["text"].to_pylist(), table["later"].to_pylist(), table["doc_id"].to_pylist(), strict=True), key=lambda row: row[:2])
        self.places = np.array([row[0] for row in rows], dtype=np.int64)
        self.texts, self.later, self.doc_ids = ([row[i] for row in rows] for i in (1, 2, 3))
        searched = [b"" if later else text for text, later in zip(self.texts, self.later, strict=True)]
        self.text = b"".join(searched)
        self.edges = np.cumsum([0] + [len(text) for text in searched])
        self.find_runs()

    def find_runs(self) -> None:
        data = np.frombuffer(self.text, dtype=np.uint8)
        windows = max(0, len(data) - MATCH + 1)
        changes, keys = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.uint64)]
        for at in range(0, windows, BLOCK):
            n = min(BLOCK, windows - at) + MATCH - GRAM
            words = [np.ndarray(n, dtype="<u8", buffer=self.text, offset=at + skip, strides=(1,)) for skip in range(0, GRAM, 8)]
            low = words[0] * np.uint64(0x9E3779B97F4A7C15)
            for word in words[1:]:
                low = (low ^ (low >> np.uint64(32)) ^ word) * np.uint64(0xD6E8FEB86659FD93)
            low ^= low >> np.uint64(32)
            span = 1
            while span < MATCH - GRAM + 1:
                step = min(span, MATCH - GRAM + 1 - span)
                low = np.minimum(low[:-step], low[step:])
                span += step
            new = np.flatnonzero(np.concatenate([[True], low[1:] != low[:-1]]))
            changes.append(new + at)
            keys.append(low[new])
        starts, keys = np.concatenate(changes), np.concatenate(keys)
        # Runs also end with their document's last whole window.
        stops = np.maximum(self.edges[1:] - MATCH + 1, self.edges[:-1])
        cuts = np.unique(np.concatenate([starts, self.edges[:-1], stops]))
        cuts = cuts[cuts < windows]
        doc = np.searchsorted(self.edges, cuts, side="right") - 1
        inside = cuts < stops[doc] if len(cuts) else np.zeros(0, dtype=bool)
        self.starts, self.ends, self.doc = cuts[inside], np.append(cuts[1:], windows)[inside], doc[inside]
        self.keys = keys[np.searchsorted(starts, self.starts, side="right") - 1]

    def shared_keys(self) -> np.ndarray:
        """Keys that several documents of this shard have."""
        order = np.lexsort((self.doc, self.keys))
        keys, doc = self.keys[order], self.doc[order]
        return np.unique(keys[1:][(keys[1:] == keys[:-1]) & (doc[1:] != doc[:-1])])

    def pieces(self, known: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
        """Runs whose key other documents have, the piece each holds, and per piece its first run and text."""
        wanted = np.unique(np.concatenate([self.shared_keys(), *(np.frombuffer(keys, dtype=np.uint64) for keys in known)]))
        runs = np.flatnonzero(np.isin(self.keys, wanted, kind="sort")) if len(wanted) else np.zeros(0, dtype=np.int64)
        numbers: dict[bytes, int] = {}
        piece = np.zeros(len(runs), dtype=np.int64)
        firsts = []
        for i, (start, end) in enumerate(zip(self.starts[runs].tolist(), self.ends[runs].tolist(), strict=True)):
            text = self.text[start : end + MATCH - 1]
            piece[i] = number = numbers.setdefault(text, len(numbers))
            if number == len(firsts):
                firsts.append(i)
        return runs, piece, np.array(firsts, dtype=np.int64), list(numbers)


def by_bucket(keys: np.ndarray, buckets: int) -> list[tuple[int, np.ndarray]]:
    """Positions of the keys of each bucket."""
    bucket = (mixed(keys) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    starts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    return [(int(bucket[part[0]]), part) for part in np.split(order, starts[1:]) if len(part)]


def table(schema: dict[str, pa.DataType], rows: list[tuple]) -> pa.Table:
    columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
    return pa.table([pa.array(c, kind) for c, kind in zip(columns, schema.values(), strict=True)], names=list(schema))


def match_keys(sent: pa.Table) -> pa.Table:
    """Tell every shard which of the keys it sent to a bucket other shards sent, too."""
    parts = [np.frombuffer(keys, dtype=np.uint64) for keys in sent["data"].to_pylist()]
    keys, owner = np.concatenate(parts), np.repeat(np.arange(len(parts)), [len(part) for part in parts])
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    common = order[np.append(same, False) | np.append(False, same)]
    numbers = sent["shard"].to_pylist()
    return table(NOTES, [(numbers[i], 1, None, keys[common[owner[common] == i]].tobytes()) for i in np.unique(owner[common])])


def without_repeats(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Cut every string of ``MATCH`` bytes that an earlier document has out of all ``docs`` (doc_id, text).

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept (the
    remaining bytes) and, for texts that were cut, text_sha256 (of the whole text, which
    tells rows of equal doc_id apart), one row per row of ``docs``.  Strings are
    judged on the input, in order of doc_id; a row without one counts as the
    last.  A null text counts as empty.  Rows of equal doc_id leave each other
    as they are.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select(F.col("doc_id").cast("long"), text.alias("text"))
    digests = rows.select("doc_id", F.octet_length("text").alias("n"), F.sha2("text", 256).alias("digest"))
    digests = stored(digests, "text-digests")
    shards = int((digests.agg(F.sum("n")).first()[0] or 0) // shard_bytes + 1)
    # Whole copies of an earlier text are known without a search.
    place = F.coalesce("doc_id", F.lit(LAST))
    firsts = digests.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("copies")).where("copies > 1")
    later = digests.join(firsts, "digest").where(place > F.col("first")).select("doc_id", "digest").distinct()

    shard = F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int")
    dealt = rows.withColumn("shard", shard)
    copies = later.select(shard.alias("shard"), F.lit(0).alias("kind"), place.alias("doc_id"), F.col("digest").cast("binary").alias("data"))

    def load(left: pa.Table, right: pa.Table) -> tuple[Shard, list[bytes], list[bytes]]:
        notes = right.to_pylist()
        # Ids may repeat, so a copy is known by its id and text.
        gone = {(note["doc_id"], note["data"]) for note in notes if note["kind"] == 0}
        copied = {doc_id for doc_id, _ in gone}
        ids = [LAST if i is None else i for i in left["doc_id"].to_pylist()]
        later = [i in copied and (i, hashlib.sha256(text.as_py()).hexdigest().encode()) in gone for i, text in zip(ids, left["text"], strict=True)]
        marked = left.append_column("later", pa.array(later, pa.bool_()))
        return Shard(marked), [n["data"] for n in notes if n["kind"] == 1], [n["data"] for n in notes if n["kind"] == 2]

    def send_keys(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows:
            return table(SENT, [])
        keys = np.unique(load(left, right)[0].keys)
        number = left["shard"][0].as_py()
        return table(SENT, [(bucket, number, keys[part].tobytes(), None, None, None, None) for bucket, part in by_bucket(keys, shards)])

    def send_pieces(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows:
            return table(SENT, [])
        own, known, _ = load(left, right)
        runs, _, firsts, texts = own.pieces(known)
        number, sent = left["shard"][0].as_py(), []
        for bucket, part in by_bucket(own.keys[runs[firsts]], shards):
            sizes = np.array([len(texts[i]) for i in part], dtype=np.int32)
            owners = own.places[own.doc[runs[firsts[part]]]]
            keys = own.keys[runs[firsts[part]]]
            columns = sizes, owners, part.astype(np.int32), keys
            sent.append((bucket, number, b"".join(texts[i] for i in part), *(column.tobytes() for column in columns)))
        return table(SENT, sent)

    def match_pieces(sent: pa.Table) -> pa.Table:
        # Equal pieces meet first; owner and key are those of each different text.
        numbers: dict[bytes, int] = {}
        held = []
        for data, sizes in zip(sent["data"].to_pylist(), sent["sizes"].to_pylist(), strict=True):
            ends = np.cumsum(np.frombuffer(sizes, dtype=np.int32)).tolist()
            held.append(np.array([numbers.setdefault(data[i:j], len(numbers)) for i, j in zip([0, *ends[:-1]], ends, strict=True)]))
        texts, text = list(numbers), np.concatenate(held)
        owners = np.concatenate([np.frombuffer(x, dtype=np.int64) for x in sent["owners"].to_pylist()])
        keys = np.zeros(len(texts), dtype=np.uint64)
        keys[text] = np.concatenate([np.frombuffer(x, dtype=np.uint64) for x in sent["keys"].to_pylist()])
        least = np.full(len(texts), LAST)
        np.minimum.at(least, text, owners)
        # Windows are only equal under the same key, so a key's only text needs no search.
        _, key, count = np.unique(keys, return_inverse=True, return_counts=True)
        mixed_keys = np.flatnonzero(count[key] > 1)
        found = dict(zip(mixed_keys.tolist(), first_owners([texts[i] for i in mixed_keys], least[mixed_keys], keys[mixed_keys]), strict=True)) if len(mixed_keys) else {}
        answers, at = [], 0
        for shard, pieces, sizes in zip(sent["shard"].to_pylist(), sent["pieces"].to_pylist(), sent["sizes"].to_pylist(), strict=True):
            pieces, sizes = np.frombuffer(pieces, dtype=np.int32), np.frombuffer(sizes, dtype=np.int32)
            here = slice(at, at + len(pieces))
            at += len(pieces)
            whole = least[text[here]] < owners[here]
            spans = [np.stack([pieces, np.zeros_like(pieces), sizes - MATCH + 1], axis=1)[whole]]
            for i in np.flatnonzero(~whole & (count[key[text[here]]] > 1)):
                edges = np.flatnonzero(np.diff(found[text[here][i]] < owners[here][i], prepend=False, append=False)).reshape(-1, 2)
                spans.append(np.column_stack([np.full(len(edges), pieces[i]), edges]))
            if sum(map(len, spans)):
                answers.append((shard, 2, None, np.concatenate(spans).astype(np.int32).tobytes()))
        return table(NOTES, answers)

    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows:
            return table(KEPT, [])
        own, known, answers = load(left, right)
        runs, piece, firsts, _ = own.pieces(known)
        starts, doc = own.starts[runs], own.doc[runs]
        # Another document of the shard was first to hold the piece: all its windows go.
        again = own.places[doc] > own.places[doc[firsts[piece]]] if len(runs) else np.zeros(0, dtype=bool)
        change = np.zeros(len(own.text) + 1, dtype=np.int32)
        np.add.at(change, starts[again], 1)
        np.add.at(change, own.ends[runs][again] + MATCH - 1, -1)
        spans = np.concatenate([np.frombuffer(a, dtype=np.int32).reshape(-1, 3) for a in answers]) if answers else np.zeros((0, 3), dtype=np.int32)
        spans = spans[np.argsort(spans[:, 0], kind="stable")]
        holders = np.argsort(piece, kind="stable")
        low, high = np.searchsorted(piece[holders], spans[:, 0]), np.searchsorted(piece[holders], spans[:, 0], side="right")
        which = np.repeat(np.arange(len(spans)), high - low)
        run = holders[np.arange(len(which)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[which]]
        np.add.at(change, starts[run] + spans[which, 1], 1)
        np.add.at(change, starts[run] + spans[which, 2] + MATCH - 1, -1)
        gone = np.cumsum(change[:-1], dtype=np.int32) > 0
        data = np.frombuffer(own.text, dtype=np.uint8)
        kept = []
        for i, (doc_id, text, later) in enumerate(zip(own.doc_ids, own.texts, own.later, strict=True)):
            part = slice(own.edges[i], own.edges[i + 1])
            mask = np.full(len(text), len(text) >= MATCH) if later else gone[part]
            spans_here = int(np.count_nonzero(np.diff(mask, prepend=False) & mask))
            rest = text if not spans_here else b"" if later else data[part][~mask].tobytes()
            kept.append((doc_id, len(text), len(text) - len(rest), spans_here, rest, hashlib.sha256(text).hexdigest() if spans_here else None))
        return table(KEPT, kept)


    def with_notes(notes: DataFrame):
        return dealt.groupBy("shard").cogroup(notes.groupBy("shard"))

    keys = with_notes(copies).applyInArrow(send_keys, SENT_SCHEMA)
    notes = stored(copies.unionByName(keys.groupBy("bucket").applyInArrow(match_keys, NOTES_SCHEMA)), "repeated-keys")
    pieces = with_notes(notes).applyInArrow(send_pieces, SENT_SCHEMA)
    answers = stored(pieces.groupBy("bucket").applyInArrow(match_pieces, NOTES_SCHEMA), "repeated-windows")
    return with_notes(notes.unionByName(answers)).applyInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, text_sha256 string"
    )


def document_remains(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of all documents without the strings of earlier ones, as counts and a digest."""
    kept = without_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
