"""The language model: exact counts, normalised probabilities and a gain on held-out texts."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shiftlens.llm import log_bilinear as lm

SCHEMA = "doc_id long, text string, row int, number int"
rng = np.random.default_rng(4)


def table(spark, texts):
    return spark.createDataFrame([(i, t, 1, 1) for i, t in enumerate(texts)], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))


@pytest.mark.parametrize("looked_up", [lm.LOOKED_UP, 20], ids=["all looked up", "most joined"])
def test_counts_and_base_score(spark, monkeypatch, looked_up):
    monkeypatch.setattr(lm, "LOOKED_UP", looked_up)
    texts = [" ".join(rng.choice(["The", "the", "é", "É", "x y", *(f"w{i}" for i in range(40))], 30)) for _ in range(40)]
    texts += [None, "", " \n", "unseen the", "y" * 100_000, texts[0], texts[0]]
    got = {r.doc_id: r for r in lm.score_documents(table(spark, texts), F.col("doc_id") % 4 != 3).collect()}
    seen = Counter(w for i, t in enumerate(texts) if i % 4 != 3 for w in [*words(t), None])
    tokens = sum(seen.values())
    assert len(got) == len(texts) and {r.train_tokens for r in got.values()} == {tokens}
    for i, text in enumerate(texts):
        own = [*words(text), None]
        assert (got[i].learned, got[i].n_tokens, got[i].n_known) == (i % 4 != 3, len(own), sum(w in seen for w in own))
        assert got[i].base_score == pytest.approx(sum(math.log10((seen[w] + 1) / (tokens + len(seen) + 1)) for w in own))
        assert math.isfinite(got[i].score) and got[i].score < 0


def test_model_learns_from_context(spark):
    # Two made-up languages, each with its own words: a word tells which ones follow.
    texts = [" ".join(rng.choice([f"{s}{k}{s}" for k in range(60)], 50)) for s in rng.choice(["ba", "or"], 4000)]
    got = lm.score_documents(table(spark, texts), F.col("doc_id") % 5 != 0).where("NOT learned").agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert (got[0] - got[1]) / got[2] > 0.2  # of log10(2) = 0.3 at best


def test_probabilities_sum_to_one():
    model = lm.LogBilinearModel(rng.integers(0, 100, 300))
    every = np.arange(300)
    for bias in (0, 200, -200):  # the last two leave the range of plain sums
        model.parameters[2] += np.float32(bias)
        assert np.exp(model.log_probabilities(every, np.tile([5, 0, 7], (300, 1)))).sum() == pytest.approx(1, abs=1e-3)


def test_nothing_learned_and_no_rows(spark):
    got = lm.score_documents(table(spark, ["a b", None]), F.lit(None).cast("boolean")).orderBy("doc_id").collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in got] == [(3, 0, 0, 0.0), (1, 0, 0, 0.0)]
    assert lm.score_documents(table(spark, []), F.lit(True)).collect() == []
