"""Periodic runs against all periods of all stretches. All texts are made up for the tests."""

import random

import numpy as np

from postpulse.llm.periodic_runs import find_runs, periodic_runs


def all_runs(words, min_length=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i + period < len(words) and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                if i + period - start >= max(min_length, 2 * period):
                    found.setdefault((start, i + period), period)
                start = None
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda run: (run[0], run[2]))


def repetitive(rng):
    kinds, period = rng.choice((1, 2, 2, 3)), rng.randint(1, 20)
    noise = lambda: [rng.randrange(kinds) for _ in range(rng.randint(0, 12))]
    root = [rng.randrange(kinds) for _ in range(period)]
    return noise() + (root * 6)[: rng.randint(2 * period, 5 * period)] + noise()


def test_runs_match_all_periods():
    rng = random.Random(5)
    for _ in range(4000):
        words = repetitive(rng)
        for min_length in (2, 12):
            runs = list(zip(*(part.tolist() for part in find_runs(np.array(words), min_length))))
            assert runs == all_runs(words, min_length), words


def test_documents(spark):
    rng = random.Random(6)
    texts = [None, "", " \n\t", "one", "same " * 40_000, "é\x1cè " * 12]
    texts += [" ".join("wxyz"[w] for w in repetitive(rng)) for _ in range(200)]
    rows = [(None if i == 3 else i // 2, text, "clash") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    found = sorted(((r["doc_id"], r["collapsed"], [tuple(x) for x in r["runs"]]) for r in periodic_runs(docs).collect()), key=repr)
    expected = []
    for doc_id, text, _ in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = [(0, 40_000, 1)] if len(words) == 40_000 else all_runs(words)
        repeats = {i for start, length, period in runs for i in range(start + period, start + length)}
        expected.append((doc_id, " ".join(w for i, w in enumerate(words) if i not in repeats), runs))
    assert found == sorted(expected, key=repr)
    assert periodic_runs(docs.limit(0)).count() == 0
