"""Mixing sources to target weights by fitting a budget of words with whole documents."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.texts import word_count
from postpulse.operators.ranking import with_position

MAX_REPEATS = 3
# Words left to the exact search; the longer part of a budget is filled in proportion first.
SEARCH_WORDS = 1 << 15


def targets(sizes: dict[str | None, int], weights: tuple[int, ...] = (1, 2, 3)) -> dict[str | None, float]:
    """Words wanted of each source: shares of all words by weight, at most ``MAX_REPEATS`` times its size.

    Sources take the weights in turn, in code point order with the null source
    last. What a source cannot supply is shared among the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    limit = {s: float(MAX_REPEATS * sizes[s]) for s in order}
    wanted, free, left = {}, list(order), float(sum(sizes.values()))
    while free:
        unit = left / sum(weight[s] for s in free)
        full = [s for s in free if weight[s] * unit > limit[s]]
        for source in full or free:
            wanted[source] = limit[source] if full else weight[source] * unit
            left -= wanted[source]
        free = [s for s in free if s not in wanted]
    return wanted


def _subset_sum(lengths: list[int], counts: list[int], budget: int) -> dict[int, int]:
    """How many documents of each length add up to the largest total within ``budget``.

    Bounded knapsack over a bit set of reachable totals; a length with many
    documents enters as bundles of 1, 2, 4, ... of them.
    """
    room = (1 << (budget + 1)) - 1
    reachable, bundles = [1], []
    for length, count in zip(lengths, counts):
        count, size = min(count, budget // length), 1
        while count > 0 and not reachable[-1] >> budget & 1:
            size = min(size, count)
            bundles.append((length, size))
            reachable.append((reachable[-1] | reachable[-1] << length * size) & room)
            count, size = count - size, size * 2
    total, taken = reachable[-1].bit_length() - 1, {}
    for (length, size), before in zip(reversed(bundles), reversed(reachable[:-1])):
        if not before >> total & 1:
            total -= length * size
            taken[length] = taken.get(length, 0) + size
    return taken


def fit_budget(lengths: list[int], counts: list[int], budget: float) -> dict[int, int]:
    """Documents to take of each length so that their words come nearest to ``budget`` from below.

    Every length first gives its proportional share, then single documents
    fill the budget up to the part that the exact search settles.
    """
    words = sum(n * c for n, c in zip(lengths, counts))
    if words <= 0 or budget <= 0:
        return {}
    share = min(1.0, budget / words)
    taken = {n: int(share * c) for n, c in zip(lengths, counts)}
    left = int(budget) - sum(n * k for n, k in taken.items())
    free = {n: c - taken[n] for n, c in zip(lengths, counts) if n > 0}
    for length in sorted(free, reverse=True):
        if free[length] and length <= left - SEARCH_WORDS:
            taken[length] += 1
            free[length] -= 1
            left -= length
    usable = [n for n in sorted(free) if free[n] and n <= left]
    for length, more in _subset_sum(usable, [free[n] for n in usable], max(left, 0)).items():
        taken[length] += more
    return taken


def _fit_source(cells: pd.DataFrame) -> pd.DataFrame:
    """Plan one source from its distinct lengths."""
    cells = cells.sort_values("size")
    own = int((cells["size"] * cells["documents"]).sum())
    target = float(cells["target"].iloc[0])
    repeats = min(MAX_REPEATS, int(target // own)) if own else 0
    taken = fit_budget(cells["size"].tolist(), cells["documents"].tolist(), target - repeats * own)
    return cells.assign(
        source_size=own, repeats=repeats, extra=[taken.get(n, 0) for n in cells["size"]]
    )[["source", "size", "first", "source_size", "target", "repeats", "extra"]]


def mix_sources(sized: DataFrame, row_id: str = "doc_id", seed: int = 7) -> DataFrame:
    """How often each document enters the mix, as ``copies``, with ``source_size`` and its source's ``target``.

    ``sized`` has ``source`` and ``size`` (words) besides the id. A source
    gives all its documents as many whole times as its target allows; the rest
    of the budget is met by a choice among its documents, by exact length and
    then in seeded order. The driver holds one number for each source; one
    task holds a source's distinct lengths with their counts, never its
    documents. Documents without words may be chosen, and weigh nothing. Null
    sources form one source, repeated rows count as often as they occur.
    """
    spark = sized.sparkSession
    placed = with_position(
        sized.withColumn("draw", F.xxhash64(F.lit(seed), row_id)), ["source", "size", "draw", row_id]
    ).drop("draw")
    cells = (
        placed.groupBy("source", "size")
        .agg(F.count("*").alias("documents"), F.min("position").alias("first"))
    )
    sizes = cells.groupBy("source").agg(F.sum(F.col("size") * F.col("documents"))).collect()
    wanted = spark.createDataFrame(
        list(targets({row[0]: row[1] for row in sizes}).items()), "of string, target double"
    )
    fitted = (
        cells.join(wanted, F.col("source").eqNullSafe(F.col("of")))
        .drop("of")
        .groupBy("source")
        .applyInPandas(
            _fit_source,
            "source string, size long, first long, source_size long, target double, repeats int, extra long",
        )
        .withColumnsRenamed({"source": "of", "size": "length"})
    )
    chosen = (F.col("position") - F.col("first") < F.col("extra")).cast("int")
    return (
        placed.join(fitted, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("length")))
        .withColumn("copies", F.col("repeats") + chosen)
        .drop("of", "length", "first", "position", "repeats", "extra")
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as it was taken; other columns are kept.

    Rows that repeat an id share one decision.
    """
    decisions = (
        mix_sources(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
        .groupBy("doc_id")
        .agg(F.max("copies").alias("mix__copies"))
        .where("mix__copies > 0")
    )
    repeated = F.explode(F.array_repeat(F.lit(0), F.col("mix__copies")))
    return (
        docs.join(decisions, "doc_id")
        .select(*(docs[c] for c in docs.columns), repeated.alias("mix__copy"))
        .drop("mix__copy")
    )
