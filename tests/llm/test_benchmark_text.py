"""Benchmark text in documents, against a plain search. All texts are random words made up for the test."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa

from shiftlens.llm.decontamination import WindowIndex, contamination_table, find_benchmark_text


def plain(texts, items, size=10):
    """Per text: words, words hit and items found, by comparing every window with every other."""
    def words(text):
        return re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(len(w) - size, 0) + 1 if w else 0):
            windows.setdefault(tuple(w[i:i + size]), set()).add(item)
    out = []
    for text in texts:
        w, hit, found = words(text), set(), set()
        for length in {len(k) for k in windows}:
            for i in range(len(w) - length + 1):
                owners = windows.get(tuple(w[i:i + length]))
                if owners:
                    hit.update(range(i, i + length))
                    found |= owners
        out.append((len(w), len(hit), sorted({str(i) for i in found if i is not None})))
    return out


def made_up_texts():
    pick = random.Random(11)
    vocabulary = ["a", "B", "ça", "Ça", "x1", "Straße", "K", "longer", "words", "日本"]

    def text(n):
        return "".join(pick.choice(vocabulary) + pick.choice([" ", ", ", "\n", "\x00", " - "]) for _ in range(n))

    items = [(i, text(n)) for i, n in enumerate([14, 40, 10, 9, 6, 25, 300])]
    items += [(7, items[1][1]), (8, None), (9, ""), (10, "?!"), (None, text(12)), (1, text(15)), (11, items[3][1].upper())]
    texts = [None, "", "...", text(500), text(9)]
    for _, item in items:
        texts += [text(30) + (item or "") + text(5), (item or "")[3:] + text(20), (item or "").lower()]
    return texts + texts[-3:], items


def test_every_window_of_the_benchmark_is_found(spark, tmp_path):
    texts, items = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    expected = plain(texts, items)
    assert sum(hit > 0 for _, hit, _ in expected) > 20 and any(hit == 0 < n for n, hit, _ in expected)
    got = contamination_table(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in got] == [
        (n, hit, len(found), hashlib.sha256(",".join(found).encode()).hexdigest(), hit > 0) for n, hit, found in expected]
    blocks = find_benchmark_text(docs, benchmark, max_bytes=1000).orderBy("doc_id").collect()
    assert [r["items"] for r in blocks] == [found for _, _, found in expected]


def test_the_index_stays_within_five_times_its_text():
    pick = random.Random(5)
    texts = [" ".join("".join(pick.choices("abcdefgh", k=pick.randint(2, 8))) for _ in range(200)) for _ in range(300)]
    index = WindowIndex.build(pa.table({"item": [str(i) for i in range(300)], "text": texts}), 10)
    assert index.nbytes() + sum(f.nbytes for _, f in index.filters().values()) < 5 * sum(map(len, texts))


def test_equal_hashes_of_different_words_are_no_hit():
    index = WindowIndex.build(pa.table({"item": ["0", "1"], "text": ["one two three", "one two four"]}), 3)
    places = np.sort(index.windows[3][1])
    assert index._owners(places, b"one\0two\0four\0") == [1] and index._owners(places, b"one\0two\0five\0") == []
    assert index._owners(places, b"one\0two\0four\0more\0") == []
