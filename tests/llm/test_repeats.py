"""Periodic runs against a comparison of every word with every other."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentscope.llm import repeats


def plain_runs(words):
    """All runs by trying every period; of equal stretches the smallest period stays."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i + period - start
            if i > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            i += 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def some_words(pick):
    words = [pick.randrange(pick.choice([1, 2, 3, 9])) for _ in range(pick.randint(0, 90))]
    for _ in range(pick.randint(0, 2)):
        period, start = pick.randint(1, 17), pick.randrange(len(words) + 1)
        for i in range(start + period, min(len(words), start + pick.randint(1, 99))):
            words[i] = words[i - period]
    return words


def test_runs_are_those_of_a_plain_search():
    pick = random.Random(4)
    for _ in range(3000):
        words = some_words(pick)
        assert [tuple(r) for r in repeats.periodic_runs(np.array(words, np.int64)).tolist()] == plain_runs(words), words


def test_runs_of_texts(spark, odd_docs, no_docs):
    pick = random.Random(7)
    texts = [None, "", " \t\n", "same " * 50_000, "a\u00a0b a\u00a0b " * 3, "\x1cx " * 6]
    texts += [pick.choice(" \n\t").join(f"w{w}é" for w in some_words(pick)) + pick.choice(["", " "]) for _ in range(300)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string").repartition(3)
    for row in docs.select("id", repeats.repeats(F.col("text")).alias("r")).collect():
        words = [w.decode() for w in (texts[row.id] or "").encode().split()]
        runs = [tuple(r) for r in row.r.runs]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert runs == (plain_runs(words) if len(words) < 1000 else [(0, 50_000, 1)])
        assert row.r.n_words == len(words)
        assert row.r.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    collapsed = repeats.collapse_repeats(odd_docs)
    assert collapsed.columns == odd_docs.columns
    changed = {r.doc_id: r.text for r in collapsed.collect()}
    assert changed[5] == "long text" and changed[3] is None and changed[6] == "12345 !!"
    assert repeats.collapse_repeats(no_docs).count() == 0


@pytest.mark.parametrize("size", [10, 300])
def test_texts_worked_on_together_keep_their_own_runs(spark, monkeypatch, size):
    monkeypatch.setattr(repeats, "ranges_by_sum", lambda sizes: [(a, a + size) for a in range(0, len(sizes), size)])
    import pyarrow as pa
    texts = ["x x x", "x x x", "x x x x x x", "", "x y x y x y x y"] * 4
    parts = list(repeats._runs_of_texts(pa.array(texts)))
    assert sum(len(runs) for runs, _, _ in parts) == 8
