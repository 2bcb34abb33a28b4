"""Spelling variants: words one typing slip apart, found by walking a trie with joins.

All words form one trie, kept as a distributed table with a row per branching
node: its edges, each with the characters up to the next branching node.  Every word
starts on its own path; level by level, a join moves its states (what is left of the word,
node, edits) one edge down.  A slip is only tried where a word leaves its own
path.  Words that reach an end after one edit are neighbours.

Near the root every letter follows every other, and a slip there would lead almost anywhere.
So the trie of all words only finds slips in the second half of a word, and a trie of all
words read backwards finds the others.

Nodes are 64-bit hashes of their prefixes.  Two that clash only add candidates,
and the words of every pair are compared in the end, so results are exact.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.tables import stored

END = "\0"  # closes every word; words themselves have no such character
HOT_SHARE = 200
FORM_RATIO = 10
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(docs: DataFrame, min_length: int = 7) -> DataFrame:
    """``doc_id, run``: every maximal run of at least ``min_length`` Latin letters, A-Z in lower case.

    A null text has none; repeated rows and runs are all kept.
    """
    text = F.translate("text", CAPITALS, SMALL)
    found = F.regexp_extract_all(text, F.lit(f"[a-zÀ-ÿ]{{{min_length},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(found).alias("run"))


def frequent_words(runs: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``word, n`` of the runs that are long and frequent enough."""
    counts = runs.where(F.length("run") >= min_length).groupBy(F.col("run").alias("word")).agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= min_count)


def lookahead(text: Column, start: Column | int) -> Column:
    """One of 64 bits, chosen by the two characters from ``start`` on."""
    gram = text.substr(F.lit(start) if isinstance(start, int) else start, F.lit(2))
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(gram), F.lit(64)).cast("int"))


def join_by_node(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """``rows`` with the row of ``nodes`` for their node, however many share one.

    Nodes with more than 1 / ``HOT_SHARE`` of the rows, so fewer than ``HOT_SHARE``,
    are broadcast; only the rows of other nodes are shuffled.
    """
    counts = rows.groupBy("node").count()
    hot = [r.node for r in counts.where(F.col("count") > rows.count() / HOT_SHARE).collect()]
    is_hot = F.col("node").isin(hot)
    return rows.where(is_hot).join(F.broadcast(nodes.where(is_hot)), "node").unionByName(rows.where(~is_hot).join(nodes.where(~is_hot), "node"))


def trie(words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The trie over ``id, ended``: ``node, edges`` of every branching node, and ``id, ended, path`` of every word.

    An edge has its characters (``label``), the node or word it leads to (``child``),
    whether that is a word (``final``), and which characters may follow (``mask``).  A path
    lists the branching nodes that a word passes, each with its place in the word.
    """
    ended, at = F.col("ended"), F.col("at")
    places = F.sequence(F.lit(0), F.length("ended") - 1)
    # Only short pieces of a word leave this step, so words of any length are fine.
    steps = words.select(
        "id",
        F.inline(
            F.transform(
                places,
                lambda p: F.struct(
                    p.alias("at"),
                    F.xxhash64(ended.substr(F.lit(1), p)).alias("node"),
                    ended.substr(p + 1, F.lit(1)).alias("next"),
                    lookahead(ended, p + 1).alias("bit"),
                ),
            )
        ),
    )
    steps = stored(steps, "trie-steps")
    branching = steps.groupBy("node").agg(F.min("next").alias("low"), F.max("next").alias("high"), F.bit_or("bit").alias("mask"))
    branching = stored(branching.where((F.col("low") < F.col("high")) | (F.col("node") == root())).select("node", "mask"), "trie-nodes")
    stops = join_by_node(steps.select("id", "at", "node"), branching)
    paths = stops.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("at", "node", "mask"))).alias("path")).join(words, "id")
    paths = stored(paths, "trie-paths")
    hops = paths.select("id", "ended", F.posexplode("path").alias("place", "stop"), F.col("path")).select(
        "id", "ended", "stop.at", "stop.node", F.get("path", F.col("place") + 1).alias("to")
    )
    inner = hops.where("to is not null").select(
        "node", F.col("to.node").alias("child"), "to.mask", ended.substr(at + 1, F.col("to.at") - at).alias("label")
    )
    inner = inner.groupBy("node", "child", "mask").agg(F.first("label").alias("label")).withColumn("final", F.lit(False))
    last = hops.where("to is null").select(
        "node", F.col("id").alias("child"), F.lit(0).cast("long").alias("mask"), ended.substr(at + 1, F.length("ended")).alias("label"), F.lit(True).alias("final")
    )
    # At most one edge for every character that can follow.
    edges = inner.unionByName(last).groupBy("node").agg(F.collect_list(F.struct("child", "label", "mask", "final")).alias("edges"))
    return stored(edges, "trie-edges"), paths


def root() -> Column:
    return F.xxhash64(F.lit(""))


def moved(states: DataFrame, edges: DataFrame) -> DataFrame:
    """The states after one more edge: ``id, rest, node, edits, open, final``.

    Without an edit so far, and with at most ``open`` characters left, a word also tries to replace its next character by a greater
    one and to leave it out; the opposite slips are found from the other word.
    """
    rest, label, edits = F.col("rest"), F.col("label"), F.col("edits")
    size = F.length("label")
    after = rest.substr(F.lit(2), F.length("rest"))
    first, other = rest.substr(1, 1), label.substr(1, 1)
    may_edit = (edits == 0) & (F.length("rest") <= F.col("open")) & (first != END) & (other != first)

    def left(skipped: Column, n: Column) -> Column:
        return F.struct(rest.substr(skipped + 1, F.length("rest")).alias("rest"), n.cast("int").alias("edits"))

    outcomes = F.array_compact(
        F.array(
            F.when(rest.startswith(label), left(size, edits)),
            F.when(may_edit & (other > first) & after.startswith(label.substr(F.lit(2), size)), left(size, F.lit(1))),
            F.when(may_edit & after.startswith(label), left(size + 1, F.lit(1))),
        )
    )
    tried = join_by_node(states, edges).select("id", "rest", "edits", "open", F.inline("edges"))
    went = tried.select("id", "open", F.col("child").alias("node"), "mask", "final", F.inline(outcomes))
    alive = F.when(F.col("final"), (F.col("edits") == 1) & (F.col("rest") == "")).otherwise(
        F.col("mask").bitwiseAND(lookahead(F.col("rest"), 1)) != 0
    )
    return went.where(alive).select("id", "rest", "node", "edits", "open", "final")


def found_neighbours(ended: DataFrame, kept: Column) -> list[DataFrame]:
    """``id, other_id`` of words one edit apart, where the edit comes after the first ``kept`` characters of the word."""
    edges, paths = trie(ended)
    start = F.element_at(F.filter("path", lambda stop: stop["at"] <= kept), -1)
    states = paths.select("id", "ended", start.alias("start"), (F.length("ended") - kept).alias("open"))
    states = states.select("id", F.col("ended").substr(F.col("start.at") + 1, F.length("ended")).alias("rest"), "start.node", F.lit(0).alias("edits"), "open")
    found = []
    while not states.isEmpty():
        level = stored(moved(states, edges), "trie-level")
        states = level.where(~F.col("final")).drop("final")
        found.append(level.where("final").select("id", F.col("node").alias("other_id")))
    return found


def near_words(words: DataFrame) -> DataFrame:
    """``word, other``: all pairs of distinct words one insertion, deletion or replacement apart, both ways round.

    Null words are left out; a repeated word counts once.
    """
    words = words.select("word").where("word is not null").distinct()
    words = stored(words.select(F.xxhash64("word").alias("id"), "word"), "words")
    half = F.floor((F.length("ended") - 1) / 2).cast("int")
    forwards = words.select("id", F.concat("word", F.lit(END)).alias("ended"))
    backwards = words.select("id", F.concat(F.reverse("word"), F.lit(END)).alias("ended"))
    found = [*found_neighbours(forwards, half), *found_neighbours(backwards, F.length("ended") - 1 - half)]
    if not found:
        return words.select("word", F.col("word").alias("other")).limit(0)
    others = words.select(F.col("id").alias("other_id"), F.col("word").alias("other"))
    pairs = reduce(DataFrame.unionByName, found).join(words, "id").join(others, "other_id").where(F.levenshtein("word", "other", 1) == 1)
    pairs = stored(pairs.select(F.least("word", "other").alias("word"), F.greatest("word", "other").alias("other")).distinct(), "near-words")
    return pairs.unionByName(pairs.select(F.col("other").alias("word"), F.col("word").alias("other")))


def spelling_groups(counts: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """Each word of ``word, n`` with its likely correct form.

    Output: ``word, form, root, n, n_near, form_n``.  ``form`` is the most frequent near
    word, ties to the smallest, if it is at least ``ratio`` times as frequent as the word;
    ``root`` is where following the forms ends.  An empty table gives an empty result.
    """
    counts = stored(counts.select("word", "n"), "word-counts")
    near = near_words(counts).join(counts.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")
    best = near.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("minus_n"), F.col("other").alias("word"))).alias("best")
    )
    has_form = -F.col("best.minus_n") >= ratio * F.col("n")
    judged = counts.join(best, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(has_form, F.col("best.word")).alias("form"),
        F.when(has_form, -F.col("best.minus_n")).alias("form_n"),
    )
    judged = stored(judged, "word-forms")
    roots = judged.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        # Forms grow in frequency, so the chains are short and end; each round doubles the reach.
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next_root"))
        step = stored(roots.join(further, "root", "left"), "word-roots")
        roots = step.select("word", F.coalesce("next_root", "root").alias("root"))
        if step.where("next_root is not null").isEmpty():
            break
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
