"""Passages that repeat across documents, by MinHash banding of paragraphs.

Repeated text often sits in the middle of another paragraph, so long paragraphs
are cut where their own words say so: before the pair of words whose hash is the
smallest around.  A passage is then cut alike wherever it stands.  Since one changed word
is much of a short piece, whole paragraphs are compared, too.  Each piece gets a
MinHash of its five-word shingles; ``BANDS`` bands of ``ROWS`` hashes find 98 %
of the pairs at 0.8 Jaccard similarity and all equal ones.  Pieces that share a
band are compared by exact Jaccard similarity, similar ones form components, and
all but a component's first document lose them.  A band's n texts give fewer than n links.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.llm.components import connected
from quire.llm.shingles import mixed, shingle_hashes, word_hashes
from quire.llm.suffixes import LAST, by_bucket, table
from quire.llm.tables import stored
from quire.sources.parquet import read_table

REACH = 5  # words on either side that a cut looks at
BANDS, ROWS = 4, 2
SIMILARITY = 0.8
MIN_WORDS = 20  # of neighbouring removed pieces; cuts leave more than that of a passage of 50 words
SHARD_BYTES = 8 << 20
# What shards send to buckets and hear back: parts of band keys and texts, and which of them others have.
KEYS = {"bucket": pa.int32(), "shard": pa.int32(), "keys": pa.binary(), "texts": pa.binary()}
KEYS_SCHEMA = "bucket int, shard int, keys binary, texts binary"
HEARD = {"shard": pa.int32(), "bucket": pa.int32(), "places": pa.binary(), "several": pa.binary()}
HEARD_SCHEMA = "shard int, bucket int, places binary, several binary"
PIECES = {"text": pa.int64(), "band": pa.int64(), "doc_id": pa.int64(), "first_word": pa.int64(), "words": pa.int64(), "shingles": pa.binary()}
PIECES_SCHEMA = "text long, band long, doc_id long, first_word long, words long, shingles binary"


def piece_starts(text: bytes, starts: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word of every piece of a text (after line breaks, and at local minima of the word hashes), and of every line."""
    n = len(words)
    # Pairs of words repeat less within a few words than single ones, so there are few ties.
    pairs = mixed(words + np.append(words[1:], words[:1]) * np.uint64(31)) >> np.uint64(1)
    edge = np.full(REACH, np.uint64(LAST))
    around = np.lib.stride_tricks.sliding_window_view(np.concatenate([edge, pairs, edge]), REACH)
    before, after = around[: len(words)].min(axis=1), around[REACH + 1 :].min(axis=1)
    low = (pairs < before) & (pairs <= after)
    # A word repeated over and over is a piece of its own.
    again = np.append(False, pairs[1:] == pairs[:-1])
    low = (low | np.append(again[1:], False) | np.append(False, again[:-1])) & ~again
    data = np.frombuffer(text, dtype=np.uint8)
    lines = np.searchsorted(starts, np.flatnonzero(data == 10))
    lines = np.unique(np.append(lines[lines < n], 0))
    low[lines] = True
    return np.flatnonzero(low), lines


class Pieces:
    """Word positions, shingle hashes and band keys of all pieces of one shard."""

    def __init__(self, texts: list[bytes]):
        self.doc, self.first, self.size, shingles = [], [], [], [np.zeros(0, np.uint64)]
        bands, same = [np.zeros((0, BANDS), np.uint64)], [np.zeros(0, np.uint64)]
        salts = mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64))
        for i, text in enumerate(texts):
            starts, _, words = word_hashes(text.lower())
            if len(words) < REACH:
                continue
            cuts, lines = piece_starts(text, starts, words)
            sizes, line_sizes = np.diff(cuts, append=len(words)), np.diff(lines, append=len(words))
            hashes = shingle_hashes(words)
            # Whole lines join the pieces they were cut into.
            whole = line_sizes > sizes[np.searchsorted(cuts, lines)]
            cuts, sizes = np.append(cuts, lines[whole]), np.append(sizes, line_sizes[whole])
            # A piece's shingles lie whole inside it; shorter pieces say too little to be compared.
            kept = sizes >= REACH
            cuts, sizes = cuts[kept], sizes[kept]
            if not len(cuts):
                continue
            counts = sizes - REACH + 1
            edges = np.cumsum(counts) - counts
            own = hashes[np.repeat(cuts - edges, counts) + np.arange(int(counts.sum()))]
            # Each text's hashes are mixed once; between a piece's first and last shingle lies its minimum.
            bounds = np.column_stack([cuts, cuts + counts]).ravel()
            ended = np.append(hashes, np.uint64(0))
            least = np.stack([np.minimum.reduceat(mixed(ended ^ salt), bounds)[::2] for salt in salts], axis=1)
            number = np.arange(1, BANDS + 1, dtype=np.uint64)
            bands.append(mixed(least[:, ::ROWS] * np.uint64(31) + least[:, 1::ROWS] + number))
            self.doc += [i] * len(cuts)
            self.first += cuts.tolist()
            self.size += sizes.tolist()
            shingles.append(own)
            same.append(mixed(np.add.reduceat(mixed(own), edges) + sizes.astype(np.uint64)))
        self.bands = np.concatenate(bands)
        self.texts = np.concatenate(same)  # equal for pieces with the same shingles
        self.shingles = np.concatenate(shingles)
        self.ends = np.cumsum(np.array(self.size, dtype=np.int64) - REACH + 1)

    def keyed_texts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each different pair of a band key and a text in ascending order, and the pair that every band of every piece has."""
        keys, texts = self.bands.ravel(), np.repeat(self.texts, BANDS)
        order = np.lexsort((texts, keys))
        new = np.append(True, (keys[order[1:]] != keys[order[:-1]]) | (texts[order[1:]] != texts[order[:-1]]))[: len(keys)]
        pair = np.empty(len(keys), dtype=np.int64)
        pair[order] = np.cumsum(new) - 1
        return keys[order[new]], texts[order[new]], pair.reshape(-1, BANDS)


def match_texts(sent: pa.Table) -> pa.Table:
    """Tell every shard which of its keys in a bucket other shards have, too, and which of these stand for several texts.

    Half of each hash is enough: a key taken for another one only has its pieces compared in vain.
    """
    keys = [np.frombuffer(part, dtype=np.uint32) for part in sent["keys"].to_pylist()]
    texts = np.concatenate([np.frombuffer(part, dtype=np.uint32) for part in sent["texts"].to_pylist()])
    owner, place = np.repeat(np.arange(len(keys)), [len(part) for part in keys]), np.concatenate([np.arange(len(part), dtype=np.int32) for part in keys])
    keys = np.concatenate(keys)
    order = np.argsort(keys, kind="stable")  # the owners of a key stay in order
    starts = np.flatnonzero(np.append(True, keys[order[1:]] != keys[order[:-1]]))
    sizes = np.diff(starts, append=len(order))
    shared = np.repeat(owner[order[starts]] != owner[order[starts + sizes - 1]], sizes)
    several = np.repeat(np.minimum.reduceat(texts[order], starts) != np.maximum.reduceat(texts[order], starts), sizes)[shared]
    found = order[shared]
    by_owner = np.argsort(owner[found], kind="stable")
    found, several = found[by_owner], several[by_owner]
    edges = np.searchsorted(owner[found], np.arange(sent.num_rows + 1))
    shards, buckets = sent["shard"].to_pylist(), sent["bucket"].to_pylist()
    return table(HEARD, [(shards[i], buckets[i], place[found[a:b]].tobytes(), several[a:b].tobytes()) for i, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if a < b])


def similar_texts(found: pa.Table) -> pa.Table:
    """Links between different pieces under one band key whose shingle sets are similar enough.

    All pairs that share a shingle are compared, but a piece is linked only once with each group of
    pieces that are linked already: n pieces give fewer than n links and the same components.
    """
    sets = {text: np.unique(np.frombuffer(shingles, dtype=np.uint64)) for text, shingles in zip(found["text"].to_pylist(), found["shingles"].to_pylist(), strict=True)}
    texts, one, other = list(sets), [], []
    if len(texts) > 1:
        sizes = np.array([len(s) for s in sets.values()])
        shingles = np.concatenate(list(sets.values()))
        # The pieces that hold each shingle, one after another and in order.
        order = np.argsort(shingles, kind="stable")
        holder = np.repeat(np.arange(len(texts)), sizes)[order]
        place = np.empty(len(order), dtype=np.int64)
        place[order] = np.arange(len(order))
        first = np.searchsorted(shingles[order], shingles)
        ends = np.cumsum(sizes)
        group = np.arange(len(texts))
        for i in range(1, len(texts)):
            own = slice(ends[i] - sizes[i], ends[i])
            before = np.concatenate([holder[start:stop] for start, stop in zip(first[own].tolist(), place[own].tolist(), strict=True)])
            common = np.bincount(before, minlength=i)
            near = np.flatnonzero(common >= SIMILARITY * (sizes[:i] + sizes[i] - common))
            if not len(near):
                continue
            groups, members = np.unique(group[near], return_index=True)
            one += [texts[i]] * len(groups)
            other += [texts[j] for j in near[members]]
            group[i] = groups[0]
            if len(groups) > 1:
                group[: i + 1][np.isin(group[: i + 1], groups)] = groups[0]
    return pa.table({"one": pa.array(one, pa.int64()), "other": pa.array(other, pa.int64())})


def repeated_passages(docs: DataFrame, shard_bytes: int = SHARD_BYTES, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages of ``docs`` (doc_id, text) that an earlier document has, too.

    Returns doc_id, first_word and words (where the passage stands, in white-space
    separated words), and kept_doc_id, the first document that has it.  One row
    per passage; neighbouring pieces count as one, and those under ``min_words``
    words together are left in place.  Documents without repeats give no row.
    Null texts, and rows without a doc_id, have no passages.
    """
    rows = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    shards = int((rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // shard_bytes + 1)
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int"))

    def send_keys(own: pa.Table) -> pa.Table:
        keys, texts, _ = Pieces(own["text"].to_pylist()).keyed_texts()
        number, heads, tails = own["shard"][0].as_py(), (keys >> np.uint64(32)).astype(np.uint32), texts.astype(np.uint32)
        return table(KEYS, [(bucket, number, heads[part].tobytes(), tails[part].tobytes()) for bucket, part in by_bucket(keys, shards)])

    def send_pieces(own: pa.Table, heard: pa.Table) -> pa.Table:
        if not own.num_rows:
            return table(PIECES, [])
        pieces, ids = Pieces(own["text"].to_pylist()), own["doc_id"].to_numpy()
        doc = np.array(pieces.doc, dtype=np.int64)
        keys, _, pair = pieces.keyed_texts()
        # Keys of several documents or texts here, and those that other shards have.
        key = np.cumsum(np.append(True, keys[1:] != keys[:-1])[: len(keys)]) - 1
        least, most = np.full(len(keys), LAST), np.full(len(keys), -1)
        np.minimum.at(least, key[pair], doc[:, None])
        np.maximum.at(most, key[pair], doc[:, None])
        shared, several = (least != most)[key], (np.bincount(key, minlength=len(keys)) > 1)[key]
        parts = dict(by_bucket(keys, shards))
        for bucket, places, differ in zip(*(heard[name].to_pylist() for name in ("bucket", "places", "several")), strict=True):
            found = parts[bucket][np.frombuffer(places, dtype=np.int32)]
            shared[found] = True
            several[found] |= np.frombuffer(differ, dtype=bool)
        held = np.flatnonzero(shared[pair].any(axis=1))
        texts, first, size = pieces.texts.view(np.int64), np.array(pieces.first, dtype=np.int64), np.array(pieces.size, dtype=np.int64)
        columns = {"text": texts[held], "doc_id": ids[doc[held]], "first_word": first[held], "words": size[held]}
        places = pa.table([columns.get(name, pa.nulls(len(held), kind)) for name, kind in PIECES.items()], names=list(PIECES))
        # Only under keys of several texts is anything to compare, and equal pieces are compared once.
        compared = held[(shared & several)[pair[held]].any(axis=1)]
        compared = compared[np.unique(texts[compared], return_index=True)[1]]
        sent, wanted = [], shared & several
        for i in compared.tolist():
            shingles = pieces.shingles[pieces.ends[i] - size[i] + REACH - 1 : pieces.ends[i]].tobytes()
            bands = pieces.bands[i][wanted[pair[i]]].view(np.int64)
            sent += [(int(texts[i]), band, None, None, None, shingles) for band in bands.tolist()]
        return pa.concat_tables([places, table(PIECES, sent)])

    keys = dealt.groupBy("shard").applyInArrow(send_keys, KEYS_SCHEMA)
    heard = keys.groupBy("bucket").applyInArrow(match_texts, HEARD_SCHEMA)
    pieces = stored(dealt.groupBy("shard").cogroup(heard.groupBy("shard")).applyInArrow(send_pieces, PIECES_SCHEMA), "shared-pieces")

    compared = pieces.where("band is not null").groupBy("band", "text").agg(F.first("shingles").alias("shingles"))
    links = compared.groupBy("band").applyInArrow(similar_texts, "one long, other long")
    groups = connected(links).withColumnRenamed("node", "text")
    places = pieces.where("doc_id is not null").join(groups, "text", "left").select(
        F.coalesce("component", "text").alias("passage"), "doc_id", "first_word", "words"
    )
    firsts = places.groupBy("passage").agg(F.min("doc_id").alias("kept_doc_id"))
    repeats = places.join(firsts, "passage").where("doc_id > kept_doc_id")
    # Neighbouring pieces become one passage, with pieces too short to compare between them.
    by_place = Window.partitionBy("doc_id").orderBy("first_word")
    end = F.col("first_word") + F.col("words")
    reached = F.max(end).over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    new = F.coalesce((F.col("first_word") - reached >= REACH).cast("int"), F.lit(1))
    runs = repeats.withColumn("new", new).withColumn("run", F.sum("new").over(by_place))
    merged = runs.groupBy("doc_id", "run").agg(
        F.min("first_word").alias("first_word"), (F.max(end) - F.min("first_word")).alias("words"), F.min("kept_doc_id").alias("kept_doc_id")
    )
    return merged.where(F.col("words") >= min_words).drop("run")


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated passages of all documents."""
    return repeated_passages(read_table(spark, data_dir, "documents"))
