"""Toxicity scores from a chain of linear classifiers over words and word beginnings."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.llm.wordhash import ALPHANUMERIC, mix, slices, split_words, text_buffer
from shiftlens.sources.tables import read_table

BUCKETS = 1 << 20
#: Bytes of a word's beginning, which inflected and compounded forms share.
STEM_BYTES = 5
#: Labelled documents that the chain is fitted on at most, chosen by hash and so alike in every run.
MAX_TRAINING_DOCUMENTS = 20_000
MAX_TERMS = 4096
MIN_DOCUMENTS = 4
FOLDS = 3
#: Every step of a fit is a Spark job over the training rows; as these are bounded, few tasks hold them.
FIT_TASKS = 6


def _terms(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Row ranges of a text column with the hash buckets of all words and word beginnings, and their text."""
    data, offsets = text_buffer(column)
    for i, j in slices(offsets):
        words = split_words(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], ALPHANUMERIC)
        stem = np.zeros(len(words.starts), np.uint64)
        for k in range(STEM_BYTES):
            at = np.minimum(words.starts + k, len(words.data) - 1)
            stem = stem * np.uint64(257) + np.where(words.starts + k < words.ends, ALPHANUMERIC[words.data[at]] if len(at) else 0, 0).astype(np.uint64)
        text = np.repeat(np.arange(j - i), np.diff(words.first))
        buckets = np.concatenate([words.hashes, mix(stem)]) & np.uint64(BUCKETS - 1)
        yield i, j, buckets.astype(np.int64), np.concatenate([text, text])


@dataclass
class Chain:
    """Fitted categories in order: per category the bias, a weight per bucket, and weights of earlier probabilities."""

    categories: list[str]
    buckets: np.ndarray
    bias: list[float]
    weights: np.ndarray
    links: list[np.ndarray]

    def probabilities(self, buckets: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
        """One row of category probabilities per text. A term counts once per text."""
        place = np.full(BUCKETS, -1, np.int32)
        place[self.buckets] = np.arange(len(self.buckets))
        at = place[buckets]
        known = np.flatnonzero(at >= 0)
        pairs = np.unique(text[known] * len(self.buckets) + at[known])
        owner, term = pairs // len(self.buckets), pairs % len(self.buckets)
        out = np.zeros((texts, len(self.categories)))
        for c in range(len(self.categories)):
            score = self.bias[c] + np.bincount(owner, self.weights[c][term], texts) + out[:, :c] @ self.links[c]
            out[:, c] = 1 / (1 + np.exp(-np.clip(score, -500, 500)))
        return out


def _term_sets(docs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``docs`` with ``text``, its last column, replaced by the set of its terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, buckets, text in _terms(batch.column(len(columns))):
                pairs = np.unique(text * BUCKETS + buckets)
                ends = np.searchsorted(pairs, np.arange(j - i + 1) * BUCKETS)
                terms = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(pairs % BUCKETS).cast(pa.string()))
                yield pa.RecordBatch.from_arrays([*(batch.column(c)[i:j] for c in range(len(columns))), terms], names=[*columns, "terms"])

    types = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in columns)
    return docs.select(*columns, "text").mapInArrow(run, f"{types}, terms array<string>")


def fit_chain(labelled: DataFrame, categories: Sequence[str]) -> Chain | None:
    """Fit one logistic regression per category on ``text`` and the probabilities of the categories before it.

    Those probabilities come from models that did not see the document (``FOLDS`` folds), so a later
    model learns how far to trust them. Categories are 0/1 columns. The terms whose document share
    differs most between the classes of any category take part. Returns None if some category has only
    one class.
    """
    labelled = labelled.select(*(F.col(c).cast("double").alias(c) for c in categories), F.pmod(F.xxhash64("text"), F.lit(FOLDS)).cast("int").alias("fold"), "text")
    rows = _term_sets(labelled, [*categories, "fold"]).checkpoint()
    totals = rows.agg(F.count(F.lit(1)).alias("n"), *(F.sum(c).alias(c) for c in categories)).first()
    n = totals["n"]
    if any(not totals[c] or totals[c] == n for c in categories):
        return None
    seen = rows.select(*categories, F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"), *(F.sum(c).alias(c) for c in categories))

    def chi_square(c: str):
        expected = F.col("n") * F.lit(totals[c] / n)
        return (F.col(c) - expected) ** 2 / (expected * F.lit(1 - totals[c] / n) * (F.lit(1.0) - F.col("n") / F.lit(n + 1)))

    strength = F.greatest(*(chi_square(c) for c in categories), F.lit(0.0))
    chosen = seen.where(F.col("n") >= MIN_DOCUMENTS).orderBy(strength.desc(), "term").limit(MAX_TERMS).select("term").collect()
    terms = sorted((r["term"] for r in chosen), key=int)
    if not terms:
        return None
    data = (CountVectorizerModel.from_vocabulary(terms, "terms", "words", binary=True).transform(rows)
            .select(*categories, "fold", "words").coalesce(FIT_TASKS).checkpoint())
    bias, weights, links, earlier = [], [], [], []
    for c in categories:
        data = VectorAssembler(inputCols=["words", *earlier], outputCol="features").transform(data.drop("features"))
        model = LogisticRegression(labelCol=c, regParam=1e-4, elasticNetParam=0.5, maxIter=50, standardization=False)
        fitted = model.fit(data)
        coefficients = fitted.coefficients.toArray()
        bias.append(float(fitted.intercept))
        weights.append(coefficients[:len(terms)])
        links.append(coefficients[len(terms):])
        if c != categories[-1]:
            parts = []
            for fold in range(FOLDS):
                rest = model.fit(data.where(F.col("fold") != fold))
                parts.append(rest.setProbabilityCol("_p").transform(data.where(F.col("fold") == fold)))
            data = reduce(DataFrame.unionByName, parts).withColumn(f"p_{c}", F.get(vector_to_array("_p"), F.lit(1)))
            earlier.append(f"p_{c}")
            data = data.select(*categories, "fold", "words", *earlier).coalesce(FIT_TASKS).checkpoint()
    return Chain(list(categories), np.array([int(t) for t in terms]), bias, np.array(weights), links)


def score_documents(docs: DataFrame, chain: Chain, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs`` one probability ``p_<category>`` for each category of the chain.

    A null or empty text scores as a text without known terms. Every row is scored on its whole text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, buckets, owner in _terms(batch.column(1)):
                scores = shared.value.probabilities(buckets, owner, j - i)
                yield pa.RecordBatch.from_arrays([batch.column(0)[i:j], *map(pa.array, scores.T)], names=[key, *(f"p_{c}" for c in chain.categories)])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, ", ".join([f"`{key}` {kind}", *(f"p_{c} double" for c in chain.categories)]))


def toxicity_table(spark: SparkSession, data_dir: str, max_training: int = MAX_TRAINING_DOCUMENTS) -> DataFrame:
    """Every row of ``documents`` with its probability of being poor text and of being toxic, and the verdict.

    The chain is fitted on at most ``max_training`` rows of ``labels``. If these lack a class, nothing can
    be learned: probabilities are null and no document is called toxic.
    """
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where("doc_id IS NOT NULL AND quality IS NOT NULL AND toxic IS NOT NULL")
    drawn = labels.select("doc_id", (1 - F.col("quality")).alias("poor"), "toxic").orderBy(F.xxhash64("doc_id"), "toxic", "poor").limit(max_training)
    # Small by its limit, so the texts stay where they are.
    chain = fit_chain(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"), ["poor", "toxic"])
    if chain is None:
        return docs.select("doc_id", F.lit(None).cast("double").alias("p_poor"), F.lit(None).cast("double").alias("p_toxic"), F.lit(False).alias("toxic"))
    return score_documents(docs, chain).withColumn("toxic", F.col("p_toxic") > 0.5)
