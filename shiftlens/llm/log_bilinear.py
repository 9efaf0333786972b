"""A log-bilinear language model, trained with noise-contrastive estimation on all learning documents.

A token's class is the word itself if it is frequent, else one of a few hundred classes of words by their
ending. The model predicts the class from the three classes before it; within its class a word has its share
of the class's occurrences. Both parts sum to one, so scores are normalised log-probabilities: over all known
words, the end of the text, and one unknown word per class of endings.

Every round, each task trains a copy of the model on its own texts; the copies are then averaged by the
number of tokens they saw. So all documents are learned from, and only a small model ever travels.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.llm.text import row_key
from shiftlens.llm.wordhash import SPACE_SEPARATED, Words, mix, slices, split_words, text_buffer
from shiftlens.session import materialize
from shiftlens.sources.tables import read_table

#: Words with at least one of so many tokens have a class of their own, so there are never more of them.
OWN_CLASS = 2048
#: Classes of all other words, by a hash of their last three bytes.
ENDINGS = 256
#: Words with at least one of so many tokens travel to the workers with their counts; others are joined.
LOOKED_UP = 1 << 20
CONTEXT, DIMENSIONS = 3, 16
ROUNDS = 3
SCORED = 128
BATCH, NOISE, STEP = 2048, 64, np.float32(0.1)
END = 0


def endings(words: Words) -> np.ndarray:
    """The class of each word's last three bytes."""
    code = np.zeros(len(words.starts), np.uint64)
    for back in (1, 2, 3):
        at = words.ends - back
        code = code * np.uint64(257) + np.where(at >= words.starts, SPACE_SEPARATED[words.data[np.maximum(at, 0)]], np.uint64(0))
    return (mix(code) % np.uint64(ENDINGS)).astype(np.int32)


@dataclass
class Vocabulary:
    """What the workers know of the learning tokens. Class 0 is the end of a text, then come frequent words and endings."""

    words: np.ndarray  # sorted hashes of the words that are looked up
    counts: np.ndarray  # their occurrences
    own: np.ndarray  # their own class, or 0
    class_tokens: np.ndarray  # tokens of each class
    class_mass: np.ndarray  # the same with one more for each word, and for an unknown one
    tokens: int
    types: int


def _per_text(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[tuple[pa.RecordBatch, Words]]:
    """Batches cut into bounded slices, with the words of each."""
    for batch in batches:
        data, offsets = text_buffer(batch.column(text))
        for i, j in slices(offsets):
            yield batch.slice(i, j - i), split_words(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], SPACE_SEPARATED)


def count_tokens(docs: DataFrame) -> DataFrame:
    """Per word hash its ending, its occurrences ``n`` and those in learning documents, ``c``; from (learns, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words in _per_text(batches, 1):
            learns = np.repeat(rows.column(0).to_numpy(zero_copy_only=False), np.diff(words.first))
            known, first, at = np.unique(words.hashes, return_index=True, return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(known.view(np.int64)), pa.array(endings(words)[first]), pa.array(np.bincount(at, minlength=len(known))),
                 pa.array(np.bincount(at, learns, len(known)).astype(np.int64))], names=["word", "ending", "n", "c"])

    return (docs.mapInArrow(run, "word long, ending int, n long, c long")
            .groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"), F.sum("c").alias("c")))


def build_vocabulary(counts: DataFrame, texts: int) -> Vocabulary:
    """The vocabulary of the counted words, ``texts`` of whose documents are learned from."""
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.coalesce(F.sum("c"), F.lit(0)).alias("c"), F.count_if(F.col("c") > 0).alias("types")).first()
    frequent = F.col("c") * OWN_CLASS >= max(total.c, 1)
    known = counts.where(F.col("n") * LOOKED_UP >= total.n).withColumn("own", frequent).select("word", "c", "own").toArrow()
    words, c, own = (known.column(k).to_numpy() for k in range(3))
    order = np.argsort(words.view(np.uint64))
    words, c, own = words.view(np.uint64)[order], c[order], own[order].astype(bool)
    rest = counts.where(~frequent & (F.col("c") > 0)).groupBy("ending").agg(F.sum("c").alias("c"), F.count(F.lit(1)).alias("types")).collect()
    tokens, types = np.zeros(ENDINGS), np.zeros(ENDINGS)
    for r in rest:
        tokens[r.ending], types[r.ending] = r.c, r.types
    return Vocabulary(words, c, np.where(own, np.cumsum(own), 0), np.concatenate([[texts], c[own], tokens]),
                      np.concatenate([[texts + 1], c[own] + 1, tokens + types + 1]), total.c + texts, total.types + min(texts, 1))


@dataclass
class Sequence:
    """The token classes of several texts, an end after each, and what is known of their words."""

    classes: np.ndarray
    context: np.ndarray  # the classes before each token, the nearest first; ends stand before a text
    ends: np.ndarray  # where the ends are
    at: np.ndarray  # where the words are
    found: np.ndarray  # whether a word is looked up
    counts: np.ndarray  # its occurrences then


def token_classes(words: Words, vocabulary: Vocabulary) -> Sequence:
    number = np.diff(words.first)
    place = np.searchsorted(vocabulary.words, words.hashes)
    place[place == len(vocabulary.words)] = 0
    found = vocabulary.words[place] == words.hashes if len(vocabulary.words) else np.zeros(len(place), bool)
    own, counts = (np.where(found, x[place], 0) if len(x) else np.zeros(len(place), np.int64) for x in (vocabulary.own, vocabulary.counts))
    ends = np.cumsum(number + 1) - 1
    at = np.arange(len(own)) + np.repeat(np.arange(len(number)), number)
    classes = np.zeros(len(own) + len(number), np.int64)
    classes[at] = np.where(own > 0, own, len(vocabulary.class_mass) - ENDINGS + endings(words))
    inside = np.arange(len(classes)) - np.repeat(ends - number, number + 1)
    context = np.full((len(classes), CONTEXT), END)
    for back in range(1, CONTEXT + 1):
        context[back:, back - 1] = np.where(inside[back:] >= back, classes[:-back], END)
    return Sequence(classes, context, ends, at, found, counts)


class LogBilinearModel:
    """Vectors of the classes as context and as prediction, a matrix for each context position, and biases."""

    def __init__(self, class_tokens: np.ndarray):
        rng = np.random.default_rng(0)
        share = (class_tokens + 1) / (class_tokens + 1).sum()
        self.noise, self.log_noise = np.cumsum(share), np.log(share).astype(np.float32)
        classes = len(share)
        self.parameters = [rng.normal(0, 0.1, (classes, DIMENSIONS)).astype(np.float32), rng.normal(0, 0.1, (classes, DIMENSIONS)).astype(np.float32),
                           self.log_noise[:, None].copy(), np.stack([np.eye(DIMENSIONS, dtype=np.float32) / (2 + 2 * k) for k in range(CONTEXT)])]
        self.steps = [np.full((len(p), 1), 1e-8, np.float32) for p in self.parameters]

    def predicted(self, context: np.ndarray) -> np.ndarray:
        """The vector that the context predicts."""
        before, _, _, position = self.parameters
        return sum(before[context[:, k]] @ position[k] for k in range(CONTEXT))

    def _descend(self, which: int, rows: np.ndarray, gradient: np.ndarray) -> None:
        """A step along the gradients of some rows, which may repeat; often changed rows take smaller ones."""
        order = np.argsort(rows.astype(np.uint16), kind="stable")
        rows = rows[order]
        first = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
        rows, gradient = rows[first], np.add.reduceat(gradient[order], first) / np.float32(BATCH)
        self.steps[which][rows] += np.square(gradient).mean(1, keepdims=True)
        self.parameters[which][rows] -= STEP * gradient / np.sqrt(self.steps[which][rows])

    def learn(self, classes: np.ndarray, context: np.ndarray, rng: np.random.Generator) -> None:
        """One pass in random order: tell each token from noise drawn by the frequency of classes."""
        order = rng.permutation(len(classes))
        level = self.log_noise + np.float32(np.log(NOISE))
        for at in range(0, len(order), BATCH):
            some = order[at:at + BATCH]
            token, before = classes[some], context[some]
            noise = np.minimum(np.searchsorted(self.noise, rng.random(NOISE)), len(level) - 1)
            inputs, outputs, bias, position = self.parameters
            h, wanted, drawn = self.predicted(before), outputs[token], outputs[noise]
            true = -1 / (1 + np.exp((h * wanted).sum(1) + bias[token, 0] - level[token]))
            false = 1 / (1 + np.exp(np.minimum(level[noise] - h @ drawn.T - bias[noise, 0], np.float32(80))))
            back = true[:, None] * wanted + false @ drawn
            rows = np.concatenate([token, noise])
            to_inputs = np.concatenate([back @ position[k].T for k in range(CONTEXT)])
            to_position = np.stack([inputs[before[:, k]].T @ back for k in range(CONTEXT)]).reshape(CONTEXT, -1)
            self._descend(1, rows, np.concatenate([true[:, None] * h, false.T @ h]))
            self._descend(2, rows, np.concatenate([true, false.sum(0)])[:, None])
            self._descend(0, before.T.ravel(), to_inputs)
            flat = position.reshape(CONTEXT, -1)
            to_position /= np.float32(BATCH)
            self.steps[3] += np.square(to_position).mean(1, keepdims=True)
            flat -= STEP * to_position / np.sqrt(self.steps[3])

    def log_probabilities(self, classes: np.ndarray, context: np.ndarray) -> np.ndarray:
        """Natural log-probability of each class after its context, normalised over all classes.

        Training keeps totals near one, so they are summed as they are, in blocks that stay in the processor's
        cache; a block whose totals leave the range of its numbers is summed again from its largest scores.
        """
        _, outputs, bias, _ = self.parameters
        weights = np.ascontiguousarray(np.concatenate([outputs, bias], axis=1).T)
        ones, buffer = np.ones(weights.shape[1], np.float32), np.empty((SCORED, weights.shape[1]), np.float32)
        predicted = np.concatenate([self.predicted(context), np.ones((len(context), 1), np.float32)], axis=1)
        out = np.empty(len(classes))
        for at in range(0, len(classes), SCORED):
            some = predicted[at:at + SCORED]
            scores = np.matmul(some, weights, out=buffer[:len(some)])
            own = scores[np.arange(len(some)), classes[at:at + SCORED]]
            with np.errstate(over="ignore"):
                total = np.exp(scores, out=scores) @ ones
            if total.min() < 1e-30 or not np.isfinite(total.max()):
                scores = some @ weights
                largest = scores.max(1)
                own, total = own - largest, np.exp(scores - largest[:, None]) @ ones
            out[at:at + SCORED] = own - np.log(total)
        return out

    def to_bytes(self) -> bytes:
        """All that learning changes, step sizes included, as one vector."""
        return np.concatenate([p.ravel() for p in (*self.parameters, *self.steps)]).astype(np.float64).tobytes()

    def load(self, values: np.ndarray) -> None:
        for arrays in (self.parameters, self.steps):
            for k, p in enumerate(arrays):
                arrays[k], values = values[:p.size].astype(np.float32).reshape(p.shape), values[p.size:]


def train(docs: DataFrame, vocabulary: Vocabulary) -> LogBilinearModel:
    """Fit the model on all texts of ``docs`` (row, text), a part of them in each round."""
    context = docs.sparkSession.sparkContext
    own = vocabulary.own > 0
    classes = replace(vocabulary, words=vocabulary.words[own], counts=vocabulary.counts[own], own=vocabulary.own[own])
    model, shared = LogBilinearModel(vocabulary.class_tokens), context.broadcast(classes)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, total = 0, 0.0
        for batch in batches:
            for n, values in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                tokens, total = tokens + n, total + np.frombuffer(values)
        if tokens:
            yield pa.RecordBatch.from_arrays([pa.array([tokens]), pa.array([total.tobytes()], pa.binary())], names=["tokens", "model"])

    for turn in range(ROUNDS):
        start = context.broadcast(model)

        def run(batches: Iterator[pa.RecordBatch], start=start, turn=turn) -> Iterator[pa.RecordBatch]:
            own, tokens = deepcopy(start.value), 0  # tasks of one worker share what was broadcast
            rng = np.random.default_rng([turn, TaskContext.get().partitionId()])
            for _, words in _per_text(batches, 0):
                seen = token_classes(words, shared.value)
                own.learn(seen.classes, seen.context, rng)
                tokens += len(seen.classes)
            if tokens:
                yield pa.RecordBatch.from_arrays([pa.array([tokens]), pa.array([(tokens * np.frombuffer(own.to_bytes())).tobytes()], pa.binary())], names=["tokens", "model"])

        copies = docs.where(F.pmod("row", F.lit(ROUNDS)) == turn).select("text").mapInArrow(run, "tokens long, model binary")
        sums = copies.repartition(8).mapInArrow(add_up, "tokens long, model binary").collect()
        if sums:
            model.load(sum(np.frombuffer(r.model) for r in sums) / sum(r.tokens for r in sums))
    return model


def score_documents(docs: DataFrame, learns: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text by a model of those rows for which ``learns`` is true.

    Texts are lower-cased (A-Z) and split at white space; an end follows the last word. Returns the key,
    ``learned``, ``n_tokens``, ``n_known`` (tokens that occur in a learned text), ``train_tokens`` (all learned
    tokens), ``score`` (log10 probability of the text) and ``base_score``, that of single tokens by their
    frequency with one added. A null text is an empty one and has only its end. Repeated rows are learned and
    scored one by one. Without a learned text every token is unknown.
    """
    rows = docs.select(F.col(key), F.coalesce(learns, F.lit(False)).alias("learned"), row_key(key, text).alias("row"), F.col(text).alias("text"))
    counts = materialize(count_tokens(rows.select("learned", "text")))
    vocabulary = build_vocabulary(counts, rows.where("learned").count())
    model = train(rows.where("learned").select("row", "text"), vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, model = shared.value
        number = TaskContext.get().partitionId() << 33
        mass = np.log10(vocabulary.class_mass)
        ends = np.log10(vocabulary.class_tokens[END] + 1)
        for part, words in _per_text(batches, 2):
            seen = token_classes(words, vocabulary)
            sizes = np.diff(words.first)
            text_of_word, text_of_token = np.repeat(np.arange(len(sizes)), sizes), np.repeat(np.arange(len(sizes)), sizes + 1)
            chance = model.log_probabilities(seen.classes, seen.context) / np.log(10) - mass[seen.classes]
            rare = np.append(0, np.cumsum(~seen.found))[words.first]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(number + np.arange(len(sizes))), pa.array(sizes + 1),
                 pa.array(np.bincount(text_of_word, seen.counts > 0, len(sizes)).astype(np.int64) + int(vocabulary.class_tokens[END] > 0)),
                 pa.array(np.bincount(text_of_word, np.log10(seen.counts + 1), len(sizes)) + ends),
                 pa.array(np.bincount(text_of_token, chance, len(sizes))),
                 pa.LargeListArray.from_arrays(rare, words.hashes[~seen.found].view(np.int64)).cast(pa.list_(pa.int64()))],
                names=[key, "learned", "number", "n_tokens", "n_known", "frequency", "chance", "rare"])
            number += len(sizes)

    kind = docs.schema[key].dataType.simpleString()
    scored = materialize(rows.select(key, "learned", "text").mapInArrow(
        run, f"`{key}` {kind}, learned boolean, number long, n_tokens long, n_known long, frequency double, chance double, rare array<long>"))
    # No word left here makes up more than a small share of all tokens, so no group of the join is large.
    found = (scored.select("number", F.explode("rare").alias("word")).join(counts.where("c > 0").select("word", "c"), "word")
             .groupBy("number").agg(F.count(F.lit(1)).alias("more_known"), F.sum(F.log10(F.col("c") + 1)).alias("more_frequency")))
    frequency = F.col("frequency") + F.coalesce("more_frequency", F.lit(0.0))
    return scored.join(found, "number", "left").select(
        key, "learned", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"), F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (frequency - F.col("n_tokens") * float(np.log10(vocabulary.tokens + vocabulary.types + 1))).alias("base_score"), (frequency + F.col("chance")).alias("score"))


def score_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all ``documents``; a seventh of them, by a checksum of the id, is held out from learning."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(7)) == 2
    return score_documents(read_table(spark, data_dir, "documents"), ~held_out).select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
