"""Hard negatives for contrastive training, found with bounds along spanning trees of anchors.

Anchors are compared with all rows. Nearby anchors have similar scores: if two anchors
are a distance d apart, their scores of one row differ by at most d times the row's norm. So anchors are
joined to minimum spanning trees, and a tree is walked from its root. A row's score at a parent
bounds its score at the child, and only rows whose bounds meet the child's window
of wanted scores are scored there.

Anchors come in blocks of a fixed size, each sent to all tasks; rows are read in place and never paired
by a join. A task passes on only its best rows for each anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.operators.ranking import with_position
from postpulse.session import materialize

# Anchors sent to the tasks at once, and anchors in one tree.
BLOCK_ANCHORS = 8192
TREE_ANCHORS = 256
# Rows that a task scores at once, and rows that it reads in all (fewer where tasks would stay idle).
BLOCK_ROWS = 8192
TASK_ROWS = 500_000


class AnchorTree:
    """A minimum spanning tree of anchors, as levels of children, parents and edge lengths."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        squares = (vectors**2).sum(1)
        distance = np.sqrt(np.maximum(squares[:, None] + squares - 2 * vectors @ vectors.T, 0))
        count = len(ids)
        parent, depth = np.zeros(count, int), np.zeros(count, int)
        nearest, outside = distance[0].copy(), np.arange(count) > 0
        for _ in range(count - 1):
            node = np.flatnonzero(outside)[np.argmin(nearest[outside])]
            depth[node], outside[node] = depth[parent[node]] + 1, False
            closer = outside & (distance[node] < nearest)
            parent[closer], nearest[closer] = node, distance[node][closer]
        edges = np.sqrt(((vectors - vectors[parent]) ** 2).sum(1))
        self.levels = [(n, parent[n], edges[n]) for n in (np.flatnonzero(depth == d) for d in range(depth.max() + 1))]

    def scores(
        self, rows: np.ndarray, window: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Anchors, the rows that may lie in their windows, and the scores of these, level by level.

        ``window`` gives the lowest and highest wanted score of some anchors.
        """
        norms = np.sqrt((rows**2).sum(1))
        near = np.zeros((len(self.ids), len(rows)))
        off = np.full(near.shape, np.inf)
        for nodes, parents, edges in self.levels:
            # The allowance covers rounding in norms and distances.
            off[nodes] = off[parents] + edges[:, None] * norms * (1 + 1e-9) + 1e-9
            near[nodes] = near[parents]
            low, high = window(nodes)
            meets = (near[nodes] + off[nodes] >= low[:, None]) & (near[nodes] - off[nodes] <= high[:, None])
            wanted = np.flatnonzero(meets.any(0))
            exact = self.vectors[nodes] @ rows[wanted].T
            near[np.ix_(nodes, wanted)], off[np.ix_(nodes, wanted)] = exact, 0
            yield nodes, wanted, exact


class Best:
    """The ``k`` highest scores seen for each of ``slots`` lists; equal scores go to the smaller ids."""

    def __init__(self, slots: int, k: int):
        self.k = k
        self.scores = np.full((slots, k), -np.inf)
        self.ids = np.full((slots, k), np.iinfo(np.int64).max)

    def add(self, slot: int, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in scores of rows that come by ascending id."""
        hopeful = np.flatnonzero(scores >= self.scores[slot, -1])
        if not len(hopeful):
            return
        scores, ids = scores[hopeful], ids[hopeful]
        if len(scores) > self.k:
            least = np.partition(scores, -self.k)[-self.k]
            above = np.flatnonzero(scores > least)
            take = np.append(above, np.flatnonzero(scores == least)[: self.k - len(above)])
            scores, ids = scores[take], ids[take]
        scores, ids = np.append(self.scores[slot], scores), np.append(self.ids[slot], ids)
        order = np.lexsort((ids, -scores))[: self.k]
        self.scores[slot], self.ids[slot] = scores[order], ids[order]

    def filled(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Slot, id and score of everything kept."""
        slot, place = np.nonzero(self.scores > -np.inf)
        return slot, self.ids[slot, place], self.scores[slot, place]


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors as rows of equal length, shorter ones filled up with zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(lengths), lengths.max(initial=0)))
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return rows


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and vectors of ``width`` components in blocks, each by ascending id."""
    for batch in batches:
        for first in range(0, len(batch), BLOCK_ROWS):
            part = batch.slice(first, BLOCK_ROWS)
            ids = part.column("vec_id").to_numpy(zero_copy_only=False)
            rows = _matrix(part.column("embedding"))[:, :width]
            order = np.argsort(ids, kind="stable")
            labels = part.column("label").to_numpy(zero_copy_only=False)
            yield ids[order], labels[order], np.pad(rows, ((0, 0), (0, width - rows.shape[1])))[order]


def _nearest_of_label(rows: DataFrame, trees: list[AnchorTree], k: int) -> DataFrame:
    """For every task and anchor, the ``k`` best other rows of the anchor's label."""
    shared = rows.sparkSession.sparkContext.broadcast(trees)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = shared.value
        best = [Best(len(tree.ids), k) for tree in trees]
        for ids, labels, vectors in _blocks(batches, trees[0].vectors.shape[1]):
            for tree, found in zip(trees, best):
                alike = np.isin(labels, tree.labels)
                some_ids, some_labels = ids[alike], labels[alike]
                window = lambda nodes: (found.scores[nodes, -1], np.full(len(nodes), np.inf))
                for nodes, wanted, scores in tree.scores(vectors[alike], window):
                    for node, of_node in zip(nodes, scores):
                        mine = (some_labels[wanted] == tree.labels[node]) & (some_ids[wanted] != tree.ids[node])
                        found.add(node, of_node[mine], some_ids[wanted][mine])
        for tree, found in zip(trees, best):
            slot, other, score = found.filled()
            yield pa.RecordBatch.from_arrays(
                [pa.array(tree.ids[slot]), pa.array(other), pa.array(score)], ["anchor_id", "positive_id", "score"]
            )

    return rows.mapInArrow(search, "anchor_id long, positive_id long, score double")


def _negatives(
    rows: DataFrame, trees: list[AnchorTree], positives: list[np.ndarray], k: int, lowest: int, highest: int
) -> DataFrame:
    """For every task, anchor and positive, the ``k`` best rows of other labels within the positive's window.

    ``positives`` has, for each tree, a row of positive scores for each anchor, filled up with NaN.
    """
    shared = rows.sparkSession.sparkContext.broadcast((trees, positives))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees, positives = shared.value
        best = [Best(of_tree.size, k) for of_tree in positives]
        for ids, labels, vectors in _blocks(batches, trees[0].vectors.shape[1]):
            for tree, of_tree, found in zip(trees, positives, best):
                low, high = np.fmin.reduce(of_tree, 1) * lowest / 100, np.fmax.reduce(of_tree, 1) * highest / 100

                def window(nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
                    weakest = found.scores[:, -1].reshape(of_tree.shape)
                    weakest = np.where(np.isnan(of_tree), np.inf, weakest).min(1)
                    return np.maximum(low, weakest)[nodes] - 1e-6, high[nodes] + 1e-6

                for nodes, wanted, scores in tree.scores(vectors, window):
                    for node, of_node in zip(nodes, scores):
                        others = labels[wanted] != tree.labels[node]
                        some, some_ids = of_node[others], ids[wanted][others]
                        for at, positive in enumerate(of_tree[node]):
                            inside = (100 * some >= lowest * positive) & (100 * some <= highest * positive)
                            found.add(node * of_tree.shape[1] + at, some[inside], some_ids[inside])
        for tree, of_tree, found in zip(trees, positives, best):
            slot, other, score = found.filled()
            node, at = np.divmod(slot, of_tree.shape[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(tree.ids[node]), pa.array(at), pa.array(other), pa.array(score)],
                ["anchor_id", "place", "negative_id", "negative_score"],
            )

    return rows.mapInArrow(search, "anchor_id long, place long, negative_id long, negative_score double")


def _first(found: DataFrame, keys: list[str], score: str, other: str, k: int) -> DataFrame:
    """The ``k`` best rows of each key over all tasks, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), other)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    lowest: int = 30,
    highest: int = 90,
) -> DataFrame:
    """Rows of other labels that score high, yet clearly below a positive, for every anchor and positive.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; the rows where ``is_anchor`` holds are the
    anchors. A score is the inner product with the anchor. An anchor's positives are the ``positives``
    best other rows of its label. For each of them come the ``negatives`` best rows of other
    labels whose score is ``lowest`` to ``highest`` percent of the positive's. Equal scores go by
    ``vec_id``. Whole-numbered vectors give exact scores.

    Rows without id, label or vector, or with a component that is null or not finite, take no part.
    Of rows that share an id, the one with the least label and vector counts. Shorter
    vectors count as filled up with zeros. An anchor without positives or without fitting negatives gives no rows.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = (
        vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"), is_anchor.alias("anchor"))
        .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
        .groupBy("vec_id")
        .agg(F.min(F.struct("label", "embedding", "anchor")).alias("row"))
        .select("vec_id", "row.*")
    )
    rows = materialize(rows)
    total = rows.count()
    anchors = materialize(with_position(rows.where("anchor").drop("anchor"), [F.col("label").asc(), F.col("vec_id").asc()]))
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, total // TASK_ROWS)
    rows = materialize(rows.drop("anchor").repartition(tasks))
    results, anchor_count = [], anchors.count()
    for first in range(0, anchor_count, BLOCK_ANCHORS):
        block = anchors.where(F.col("position").between(first, first + BLOCK_ANCHORS - 1)).orderBy("position").toArrow()
        block = block.combine_chunks()
        ids, labels = block["vec_id"].to_numpy(), block["label"].to_numpy()
        matrix = _matrix(block["embedding"].combine_chunks())
        cuts = range(0, len(ids), TREE_ANCHORS)
        trees = [
            AnchorTree(ids[at : at + TREE_ANCHORS], labels[at : at + TREE_ANCHORS], matrix[at : at + TREE_ANCHORS])
            for at in cuts
        ]
        best = materialize(_first(_nearest_of_label(rows, trees, positives), ["anchor_id"], "score", "positive_id", positives))
        # At most this block's anchors times their positives.
        known = best.select("anchor_id", "rank", "score").toPandas()
        scores = np.full((len(ids), positives), np.nan)
        by_id = np.argsort(ids)
        scores[by_id[np.searchsorted(ids, known["anchor_id"], sorter=by_id)], known["rank"] - 1] = known["score"]
        mined = _negatives(rows, trees, [scores[at : at + TREE_ANCHORS] for at in cuts], negatives, lowest, highest)
        mined = _first(mined, ["anchor_id", "place"], "negative_score", "negative_id", negatives)
        results.append(
            mined.join(
                best.select("anchor_id", (F.col("rank") - 1).alias("place"), "positive_id", F.col("score").alias("positive_score")),
                ["anchor_id", "place"],
            ).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
        )
        if anchor_count > BLOCK_ANCHORS:
            results[-1] = materialize(results[-1])
    if not results:
        schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score double, negative_score double"
        return vectors.sparkSession.createDataFrame([], schema)
    return reduce(DataFrame.unionAll, results)
