"""Toxicity scores from a small recurrent network over overlapping windows of words.

A bidirectional gated recurrent network reads windows of ``WINDOW`` words,
each given by a word vector and the mean vector of its character triples (a
word too rare for a vector of its own takes that of its first letters);
attention pools its states into one value per window.  A text's score comes
from its highest window, so a few words count in a text of any length.  The
network is trained in numpy on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.language import held_out
from quire.llm.shingles import mixed, word_hashes
from quire.sources.parquet import read_table

WINDOW, STRIDE = 16, 12
WORD_SIZE, CHAR_SIZE, STATE = 8, 8, 8
CHAR_BUCKETS = 1 << 12
STEM_BYTES = 4
WORD_SHARE = 0.01  # share of the texts a word must occur in to get a vector of its own
TRAINING_TEXTS = 4_000
ROUNDS, STEPS, BATCH, RATE = 10, 120, 256, 0.01
PATIENCE = 4  # rounds without a better validation loss before training stops
VALIDATION_SHARE = 0.1
TOP_WINDOWS = 4
LEAST_TEXTS = 12  # that a word with a vector of its own must occur in
DECAY = 3e-3  # holds back vectors of words that say nothing, which a small table would learn by heart
WORDS_AT_ONCE = 1 << 15
TOXIC_FROM = 0.7
UNKNOWN, PADDING = 0, 1
# Letters and digits in lower case, everything else in ASCII as a space.
PLAIN = bytes(c if c >= 128 else ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(256))

Weights = dict[str, np.ndarray]


@dataclass
class Words:
    """Words of one text: their hashes, and the buckets of their character triples, edges included."""

    hashes: np.ndarray
    stems: np.ndarray  # hashes of the first STEM_BYTES bytes
    triples: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray


def read_words(text: str) -> Words:
    plain = text.encode("utf-8", "replace").translate(PLAIN)
    starts, ends, hashes = word_hashes(plain)
    data = np.frombuffer(b" " + plain + b" ", dtype=np.uint8).astype(np.uint32)
    triples = (((data[:-2] << np.uint32(16)) + (data[1:-1] << np.uint32(8)) + data[2:]) * np.uint32(0x9E3779B1)) >> np.uint32(20)
    sizes = ends - starts
    letters = np.frombuffer(plain, dtype=np.uint8) != 32
    near = np.frombuffer(plain + b" " * STEM_BYTES, dtype=np.uint8)
    stems = np.zeros(len(starts), dtype=np.uint64)
    for i in range(STEM_BYTES):
        stems = (stems << np.uint64(8)) + near[starts + i] * (i < sizes)
    return Words(hashes, mixed(stems), triples[letters].astype(np.int32), np.cumsum(sizes) - sizes, sizes)


def windows_of(words: int, offset: int) -> np.ndarray:
    """Positions of every window of a text whose words begin at ``offset``; -1 where the text is too short."""
    if words <= WINDOW:
        return np.where(np.arange(WINDOW) < words, np.arange(WINDOW) + offset, -1)[None, :]
    firsts = np.append(np.arange(0, words - WINDOW, STRIDE), words - WINDOW)
    return firsts[:, None] + np.arange(WINDOW) + offset


def word_numbers(words: Words, vocabulary: np.ndarray) -> np.ndarray:
    numbers = np.full(len(words.hashes), UNKNOWN)
    if len(vocabulary):
        for hashes in (words.hashes, words.stems):
            rest = np.flatnonzero(numbers == UNKNOWN)
            place = np.minimum(np.searchsorted(vocabulary, hashes[rest]), len(vocabulary) - 1)
            numbers[rest] = np.where(vocabulary[place] == hashes[rest], place + 2, UNKNOWN)
    return numbers


def start_weights(words: int, rng: np.random.Generator) -> Weights:
    def normal(*shape: int, scale: float = 0.3) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    weights = {"words": normal(words + 2, WORD_SIZE), "chars": normal(CHAR_BUCKETS, CHAR_SIZE)}
    for way in ("right", "left"):
        weights |= {f"{way}_in": normal(WORD_SIZE + CHAR_SIZE, 3 * STATE), f"{way}_state": normal(STATE, 3 * STATE), f"{way}_bias": np.zeros(3 * STATE, np.float32)}
    return weights | {"attention": normal(2 * STATE), "out": normal(2 * STATE), "out_bias": np.zeros(1, np.float32)}


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def read_way(gates: np.ndarray, state_weights: np.ndarray, steps: range, keep: list | None) -> np.ndarray:
    """States after each step; ``gates`` holds the inputs' share of update, reset and candidate."""
    states = np.zeros((gates.shape[0], gates.shape[1], STATE), dtype=np.float32)
    state = np.zeros((gates.shape[1], STATE), dtype=np.float32)
    for step in steps:
        past = state @ state_weights
        both = sigmoid(gates[step, :, : 2 * STATE] + past[:, : 2 * STATE])
        update, reset = both[:, :STATE], both[:, STATE:]
        candidate = np.tanh(gates[step, :, 2 * STATE :] + reset * past[:, 2 * STATE :])
        if keep is not None:
            keep.append((step, state, update, reset, candidate, past[:, 2 * STATE :]))
        state = candidate + update * (state - candidate)
        states[step] = state
    return states


def window_logits(gates: dict[str, np.ndarray], weights: Weights, keep: dict | None = None) -> np.ndarray:
    """One logit per window from the gate inputs of both directions (step, window, gate)."""
    ways = {"right": range(WINDOW), "left": range(WINDOW - 1, -1, -1)}
    states = np.concatenate(
        [read_way(gates[way], weights[f"{way}_state"], steps, None if keep is None else keep.setdefault(way, [])) for way, steps in ways.items()], axis=2
    )
    shares = states @ weights["attention"]
    shares = np.exp(shares - shares.max(axis=0))
    shares /= shares.sum(axis=0)
    pooled = np.einsum("tn,tnh->nh", shares, states)
    if keep is not None:
        keep |= {"states": states, "shares": shares, "pooled": pooled}
    return pooled @ weights["out"] + weights["out_bias"]


def gradients(inputs: np.ndarray, labels: np.ndarray, weights: Weights) -> tuple[Weights, np.ndarray, float]:
    """Gradients of the mean log loss for the weights and for ``inputs`` (step, window, value)."""
    keep: dict = {}
    gates = {way: inputs @ weights[f"{way}_in"] + weights[f"{way}_bias"] for way in ("right", "left")}
    chance = sigmoid(window_logits(gates, weights, keep))
    loss = -float(np.mean(np.log(np.where(labels > 0, chance, 1 - chance) + 1e-9)))
    error = ((chance - labels) / len(labels)).astype(np.float32)
    states, shares = keep["states"], keep["shares"]
    found = {"out": keep["pooled"].T @ error, "out_bias": error.sum(keepdims=True)}
    pooled = error[:, None] * weights["out"]
    by_share = np.einsum("nh,tnh->tn", pooled, states)
    by_score = shares * (by_share - (shares * by_share).sum(axis=0))
    found["attention"] = np.einsum("tn,tnh->h", by_score, states)
    by_state = shares[:, :, None] * pooled + by_score[:, :, None] * weights["attention"]
    by_input = np.zeros_like(inputs)
    for way, part in (("right", slice(0, STATE)), ("left", slice(STATE, None))):
        by_gate = np.zeros_like(gates[way])
        state_weights = weights[f"{way}_state"]
        by_weights, later = np.zeros_like(state_weights), 0.0
        for step, before, update, reset, candidate, past in reversed(keep[way]):
            change = by_state[step, :, part] + later
            by_update = change * (before - candidate) * update * (1 - update)
            by_candidate = change * (1 - update) * (1 - candidate**2)
            by_reset = by_candidate * past * reset * (1 - reset)
            by_gate[step] = np.concatenate([by_update, by_reset, by_candidate], axis=1)
            by_past = np.concatenate([by_update, by_reset, by_candidate * reset], axis=1)
            by_weights += before.T @ by_past
            later = change * update + by_past @ state_weights.T
        found[f"{way}_state"], found[f"{way}_bias"] = by_weights, by_gate.sum(axis=(0, 1))
        found[f"{way}_in"] = np.einsum("tni,tng->ig", inputs, by_gate, optimize=True)
        by_input += by_gate @ weights[f"{way}_in"].T
    return found, by_input, loss


@dataclass
class ToxicityModel:
    vocabulary: np.ndarray  # hashes of the known words, ascending
    weights: Weights
    slope: float = 1.0
    shift: float = 0.0

    def highest(self, texts: list[str]) -> np.ndarray:
        """Highest window logit of each text."""
        weights = self.weights
        tables = {way: weights["words"] @ weights[f"{way}_in"][:WORD_SIZE] + weights[f"{way}_bias"] for way in ("right", "left")}
        best = np.full(len(texts), -np.inf)
        waiting: list[tuple[int, Words]] = []

        def score() -> None:
            numbers = np.concatenate([word_numbers(words, self.vocabulary) for _, words in waiting] + [[PADDING]])
            chars = np.concatenate([char_means(words, weights["chars"]) for _, words in waiting] + [np.zeros((1, CHAR_SIZE), np.float32)])
            offsets = np.cumsum([0] + [len(words.hashes) for _, words in waiting])
            places = [windows_of(len(words.hashes), offset) for (_, words), offset in zip(waiting, offsets[:-1], strict=True)]
            owner = np.repeat([i for i, _ in waiting], [len(p) for p in places])
            places = np.concatenate(places)
            given = {way: tables[way][numbers] + chars @ weights[f"{way}_in"][WORD_SIZE:] for way in tables}
            for at in range(0, len(places), 2048):
                part = places[at : at + 2048].T
                logits = window_logits({way: given[way][part] for way in given}, weights)
                np.maximum.at(best, owner[at : at + 2048], logits)
            waiting.clear()

        held = 0
        for i, text in enumerate(texts):
            words = read_words(text)
            # A very long text is read in parts that overlap by a window.
            for at in range(0, max(1, len(words.hashes) - WINDOW), WORDS_AT_ONCE):
                part = slice(at, at + WORDS_AT_ONCE + WINDOW)
                waiting.append((i, Words(words.hashes[part], words.stems[part], words.triples, words.starts[part], words.sizes[part])))
                held += len(waiting[-1][1].hashes)
                if held > WORDS_AT_ONCE:
                    score()
                    held = 0
        if waiting:
            score()
        return best

    def scores(self, texts: list[str]) -> np.ndarray:
        return sigmoid(self.slope * self.highest(texts) + self.shift)


def char_means(words: Words, table: np.ndarray) -> np.ndarray:
    if not len(words.starts):
        return np.zeros((0, CHAR_SIZE), np.float32)
    first = words.starts[0]
    given = table[words.triples[first : words.starts[-1] + words.sizes[-1]]]
    return np.add.reduceat(given, words.starts - first, axis=0) / words.sizes[:, None].astype(np.float32)


def train(texts: list[str], labels: np.ndarray, weights_of_texts: np.ndarray, seed: int = 7) -> ToxicityModel:
    """Train on windows that carry their text's label, then fit scores to the highest windows.

    After each round of ``STEPS`` steps the loss on some texts left out decides which weights are
    kept, and whether to go on, so a small table gets as many steps as it needs.
    """
    rng = np.random.default_rng(seed)
    read = [read_words(text) for text in texts]
    known, counts = np.unique(np.concatenate([np.unique(np.append(w.hashes, w.stems)) for w in read] or [np.zeros(0, np.uint64)]), return_counts=True)
    model = ToxicityModel(known[counts >= max(LEAST_TEXTS, WORD_SHARE * len(texts))], {})
    weights = model.weights = start_weights(len(model.vocabulary), rng)
    if len(np.unique(labels)) < 2:  # nothing to tell apart
        model.slope, model.shift = 0.0, -4.0
        return model

    # Left-out texts come from both classes alike.
    shuffled = np.lexsort((rng.random(len(texts)), labels))
    left_out = np.zeros(len(texts), dtype=bool)
    left_out[shuffled[:: round(1 / VALIDATION_SHARE)]] = True
    checked = [text for text, out in zip(texts, left_out, strict=True) if out]

    offsets = np.cumsum([0] + [len(w.hashes) for w in read])
    numbers = np.concatenate([word_numbers(w, model.vocabulary) for w in read] + [[PADDING]])
    own = [windows_of(len(words.hashes), offsets[i]) for i, words in enumerate(read) if not left_out[i]]
    owner = np.repeat(np.flatnonzero(~left_out), [len(places) for places in own])
    places, targets = np.concatenate(own), labels[owner].astype(np.float32)
    triples = np.concatenate([w.triples for w in read])
    sizes = np.concatenate([w.sizes for w in read])
    starts = np.cumsum(sizes) - sizes

    def inputs_of(chosen: np.ndarray) -> tuple[np.ndarray, ...]:
        """Network inputs of some windows, and where their words and character triples come from."""
        part = places[chosen].T
        real = np.flatnonzero(part.ravel() >= 0)
        place = part.ravel()[real]
        size = sizes[place]
        bucket = triples[np.repeat(starts[place] - (np.cumsum(size) - size), size) + np.arange(size.sum())]
        slot, share = np.repeat(real, size), np.repeat(1 / size, size).astype(np.float32)
        chars = np.stack([np.bincount(slot, weights["chars"][bucket, i] * share, part.size) for i in range(CHAR_SIZE)], axis=1)
        word = numbers[part]
        inputs = np.concatenate([weights["words"][word], chars.reshape(*part.shape, CHAR_SIZE).astype(np.float32)], axis=2)
        return inputs, word, bucket, slot, share

    def logits_of(chosen: np.ndarray) -> np.ndarray:
        inputs = inputs_of(chosen)[0]
        return window_logits({way: inputs @ weights[f"{way}_in"] + weights[f"{way}_bias"] for way in ("right", "left")}, weights)

    moments = {name: (np.zeros_like(value), np.zeros_like(value)) for name, value in weights.items()}
    steps, waited, best, best_weights = 0, 0, np.inf, weights
    classes = [np.flatnonzero(targets == label) for label in (0, 1)]
    for turn in range(ROUNDS):
        if turn:
            # A toxic text needs only one toxic window; a clean one must not have any.
            logits = np.concatenate([logits_of(part) for part in np.array_split(np.arange(len(places)), len(places) // 4096 + 1)])
            order = np.lexsort((-logits, owner))
            place_in_text = np.arange(len(order)) - np.searchsorted(owner[order], owner[order])
            highest = order[place_in_text < TOP_WINDOWS]
            first = order[place_in_text == 0]
            clean = np.flatnonzero(targets == 0)
            classes = [np.concatenate([highest[targets[highest] == 0], rng.permutation(clean)[: len(highest)]]), first[targets[first] == 1]]
        for _ in range(STEPS):
            chosen = np.concatenate([rng.choice(c, BATCH // 2) for c in classes])
            inputs, word, bucket, slot, share = inputs_of(chosen)
            found, by_input, _ = gradients(inputs, targets[chosen], weights)
            by_word = by_input[:, :, :WORD_SIZE].reshape(-1, WORD_SIZE)
            by_char = by_input[:, :, WORD_SIZE:].reshape(-1, CHAR_SIZE)[slot] * share[:, None]
            found["words"] = np.stack([np.bincount(word.ravel(), by_word[:, i], len(weights["words"])) for i in range(WORD_SIZE)], axis=1)
            found["chars"] = np.stack([np.bincount(bucket, by_char[:, i], CHAR_BUCKETS) for i in range(CHAR_SIZE)], axis=1)
            steps += 1
            for name, value in found.items():  # Adam, with weight decay
                mean, square = moments[name]
                mean += 0.1 * (value - mean)
                square += 0.001 * (value**2 - square)
                rate = RATE * (1 - turn / ROUNDS) * np.sqrt(1 - 0.999**steps) / (1 - 0.9**steps)
                weights[name] -= (rate * mean / (np.sqrt(square) + 1e-8) + DECAY * weights[name]).astype(np.float32)
        loss = fit_scores(model, model.highest(checked), labels[left_out], weights_of_texts[left_out])
        if loss < best:
            best, waited, best_weights = loss, 0, {name: value.copy() for name, value in weights.items()}
        elif (waited := waited + 1) == PATIENCE:
            break
    model.weights = best_weights
    fit_scores(model, model.highest(texts), labels, weights_of_texts)
    return model


def fit_scores(model: ToxicityModel, highest: np.ndarray, labels: np.ndarray, importance: np.ndarray) -> float:
    """Logistic regression of the labels on the highest logits, by Newton steps; returns the mean log loss."""
    columns = np.stack([highest, np.ones(len(highest))], axis=1)
    line = np.zeros(2)
    for _ in range(30):
        chance = sigmoid(columns @ line)
        slope = columns.T @ (importance * (labels - chance)) - 0.01 * line
        curve = (columns * (importance * chance * (1 - chance))[:, None]).T @ columns + 0.01 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        line += step * min(1.0, 2.0 / np.abs(step).max())
    model.slope, model.shift = float(line[0]), float(line[1])
    chance = sigmoid(columns @ line)
    return -float(np.average(np.log(np.where(labels > 0, chance, 1 - chance) + 1e-9), weights=importance))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_texts: int = TRAINING_TEXTS) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic 0 or 1) covers.

    At most about ``max_texts`` whole texts are used, half of them toxic where there are enough.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = known.where(~held_out())
    counts = dict(known.groupBy("toxic").count().collect())
    spread = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 20))
    shares = {toxic: min(1.0, max_texts / 2 / n) for toxic, n in counts.items()}
    limit = F.when(F.col("toxic") == 1, shares.get(1, 0) * (1 << 20)).otherwise(shares.get(0, 0) * (1 << 20))
    sample = known.where(spread < limit)  # about max_texts rows, so it may be broadcast
    texts = docs.where("text is not null").select("doc_id", "text")
    rows = texts.join(F.broadcast(sample), "doc_id").toPandas().sort_values(["doc_id", "text"])
    toxic = rows["toxic"].to_numpy().astype(int)
    return train(rows["text"].tolist(), toxic, np.array([1 / shares[t] for t in toxic]))


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with the toxicity ``score`` (0 to 1) of every whole text; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.scores(texts.tolist()), dtype="float64")

    return docs.withColumn("score", score(F.coalesce("text", F.lit(""))))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").select("doc_id", "toxic"))
    return with_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )
