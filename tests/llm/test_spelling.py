"""Spelling variants against comparing all words with each other."""

import re
from collections import Counter

import numpy as np

from shiftlens.llm import spelling

SCHEMA = "doc_id long, text string, rank int, word string"
rng = np.random.default_rng(3)


def near(a, b):
    """Whether one inserted, deleted or replaced letter makes the words equal."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(texts, least_length, least_count, ratio):
    words = Counter()
    for text in texts:
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        words.update(w for w in re.findall("[a-zÀ-ÿ]+", lower) if len(w) >= least_length)
    words = {w: n for w, n in words.items() if n >= least_count}
    out = {}
    for w, n in words.items():
        others = [v for v in words if near(w, v)]
        form = min(others, key=lambda v: (-words[v], v), default=None)
        out[w] = (form if form and words[form] >= ratio * n else None, n, len(others))
    result = set()
    for w, (form, n, count) in out.items():
        root = w
        while out[root][0]:
            root = out[root][0]
        result.add((w, form, root, n, count, words[form] if form else None))
    return result


def table(spark, texts):
    return spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], SCHEMA)


def test_variants_match_brute_force(spark):
    words = set()
    while len(words) < 300:
        word = "".join(rng.choice(list("abÀé"), int(rng.integers(3, 7))))
        words |= {word, word[1:], word + "b", word[:2] + "a" + word[3:]}
    words = [w for w in sorted(words) if w]
    texts = [" ".join(w if rng.random() < 0.5 else "".join(c.upper() if c.isascii() else c for c in w) for w in rng.choice(words, 400, p=p))
             for p in rng.dirichlet(np.full(len(words), 0.3), 12)]
    texts += [None, "", "x1y2", "Aa-aA Ωab中ab", texts[0], "ÀÉ×÷a " * 6]
    got = spelling.group_variants(table(spark, texts), least_length=3, least_count=3, ratio=2).collect()
    want = brute_force(texts, 3, 3, 2)
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert sum(r.n_near > 1 for r in got) > 100 and any(r.form and r.root != r.form for r in got)


def test_very_long_words_and_no_words(spark):
    long = "ab" * 20_000
    texts = [f"{long} {long}c {long[1:]} {long[:-2]}zb"] * 6
    got = spelling.group_variants(table(spark, texts)).collect()
    assert {r.word[-3:] + str(len(r.word)): r.n_near for r in got} == {"bab39999": 1, "bab40000": 3, "abc40001": 1, "bzb40000": 1}
    assert all(r.form is None and r.root == r.word for r in got)
    assert spelling.group_variants(table(spark, [None, "", "one two"])).collect() == []


def test_nodes_have_one_number_across_ranges(spark):
    words = sorted({"".join(rng.choice(list("ab"), int(rng.integers(1, 12)))) for _ in range(600)})
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several ranges, however few words
    try:
        rows = spelling.number_nodes(spark.createDataFrame([(w,) for w in words], "word string"), "word").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    number = {}
    for r in rows:
        assert len(r.nodes) == len(r.word) + 1
        for i, node in enumerate(r.nodes):
            assert number.setdefault(r.word[:i], node) == node
    assert len(set(number.values())) == len(number) and [r.word for r in sorted(rows, key=lambda r: r["rank"])] == words
