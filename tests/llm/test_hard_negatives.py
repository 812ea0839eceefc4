"""Hard negatives against scoring every pair. All vectors are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from postpulse.llm import hard_negatives
from postpulse.llm.hard_negatives import AnchorTree, mine_hard_negatives

VECTORS = "vec_id long, label int, embedding array<double>, rank string"


def clustered(rng, count, close=3):
    centres = [[rng.randint(-60, 60) for _ in range(6)] for _ in range(8)]
    return [
        (i, rng.randrange(3), [float(x + rng.randint(-close, close)) for x in rng.choice(centres)], "clash")
        for i in range(count)
    ]


def scored_pairs(rows, anchors, positives, negatives, lowest, highest):
    rows = sorted(rows)
    score = lambda a, b: sum(x * y for x, y in zip(a[2], b[2]))
    for anchor in rows:
        if anchor[0] % anchors:
            continue
        ranked = sorted(rows, key=lambda row: (-score(anchor, row), row[0]))
        for positive in [r for r in ranked if r[1] == anchor[1] and r[0] != anchor[0]][:positives]:
            best = score(anchor, positive)
            fits = [r for r in ranked if r[1] != anchor[1] and lowest * best <= 100 * score(anchor, r) <= highest * best]
            for rank, negative in enumerate(fits[:negatives], 1):
                yield anchor[0], positive[0], rank, negative[0], best, score(anchor, negative)


@pytest.mark.parametrize("block, tree", [(8192, 256), (20, 7)])
def test_negatives_match_all_pairs(spark, monkeypatch, block, tree):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block)
    monkeypatch.setattr(hard_negatives, "TREE_ANCHORS", tree)
    rows = clustered(random.Random(7), 400)
    rows += [(i, 1, [9.0] * 6, "clash") for i in range(400, 600)]  # a third of all rows are equal
    odd = [
        (None, 1, [1.0] * 6, ""), (601, None, [1.0] * 6, ""), (602, 1, None, ""),
        (603, 1, [1.0, None], ""), (604, 1, [float("nan")] * 6, ""), (605, 1, [float("inf")] * 6, ""),
        (0, 9, [1.0] * 6, "an id that repeats"),
    ]
    found = mine_hard_negatives(
        spark.createDataFrame(rows + odd, VECTORS).repartition(5), F.col("vec_id") % 10 == 0, 4, 6
    )
    assert sorted(map(tuple, found.collect())) == sorted(scored_pairs(rows, 10, 4, 6, 30, 90))


def test_rows_outside_the_window_are_not_scored():
    rng = random.Random(8)
    rows = clustered(rng, 500, close=1)
    matrix = np.array([row[2] for row in rows])
    tree = AnchorTree(np.arange(100), np.zeros(100), matrix[:100])
    exact, scored = matrix[:100] @ matrix.T, 0
    low = np.quantile(exact, 0.95, axis=1)
    for nodes, wanted, scores in tree.scores(matrix, lambda nodes: (low[nodes], np.full(len(nodes), np.inf))):
        assert np.array_equal(scores, exact[np.ix_(nodes, wanted)])
        assert not (np.delete(exact[nodes], wanted, axis=1) >= low[nodes, None]).any()
        scored += scores.size
    assert scored < exact.size / 2


def test_empty_tables(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert mine_hard_negatives(empty, F.lit(True)).count() == 0
    alone = spark.createDataFrame([(1, 1, [1.0], ""), (2, 2, [], "")], VECTORS)
    assert mine_hard_negatives(alone, F.lit(True)).count() == 0
