"""Periodic runs of words: passages that repeat themselves, found through a dictionary of basic factors.

A factor is a stretch of words whose length is a power of two. For each such length, all
factors of a text get names, equal ones the same name; the names of one length follow from pairs
of the length before. Where a factor occurs again within twice its length, the distance is
a possible period. Equal distances at neighbouring words form a progression that
stands for one proposal. Each proposal is extended to both sides by comparing names, longest first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Shortest run, in words, that counts.
MIN_LENGTH = 12
# Words whose factors are named together; texts are taken whole, however long.
BATCH_WORDS = 500_000


def _name(keys: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names by position for the factors at ``at``, -1 for those that occur once.

    The repeated ones also come as positions ordered by name, with their names.
    """
    order = np.argsort(keys, kind="stable")
    keys, at = keys[order], at[order]
    again = keys[1:] == keys[:-1]
    repeated = np.append(again, False) | np.append(False, again)
    at, kinds = at[repeated], np.cumsum(np.append(True, ~again))[repeated]
    names = np.full(size, -1, np.int32)
    names[at] = kinds
    return names, at, kinds


def _proposals(at: np.ndarray, kinds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and possible periods, from the occurrences of factors of ``width`` words.

    Occurrences half a width apart or less follow each other at one distance, the factor's own
    period. Such a progression proposes that distance and those to the next ones: from
    first to first, from last to last and from last to first.
    """
    gap = np.diff(at)
    near = (kinds[1:] == kinds[:-1]) & (2 * gap <= width)
    head, tail = np.flatnonzero(np.append(True, ~near)), np.flatnonzero(np.append(~near, True))
    several = head[tail > head]
    places, periods = [at[several]], [gap[several] if len(several) else several]
    for hop in range(1, 4):
        same = np.flatnonzero(kinds[head[hop:]] == kinds[head[:-hop]])
        for one, other in ((head, head), (tail, tail), (tail, head)):
            distance = at[other[same + hop]] - at[one[same]]
            places.append(at[one[same]][distance < 2 * width])
            periods.append(distance[distance < 2 * width])
    # Where one progression ends as the next begins, squares of any number of its steps may lie across.
    meet = np.flatnonzero((kinds[head[1:]] == kinds[head[:-1]]) & (tail[:-1] > head[:-1]))
    own = gap[head[meet]] if len(meet) else meet
    between = at[head[meet + 1]] - at[tail[meet]]
    touching = between < width + own
    meet, own, between = meet[touching], own[touching], between[touching]
    steps = np.minimum(tail[meet] - head[meet], (2 * width - between) // np.maximum(own, 1))
    which = np.repeat(np.arange(len(meet)), steps)
    step = np.arange(len(which)) - np.repeat(np.cumsum(steps) - steps, steps) + 1
    places.append(at[tail[meet]][which] - step * own[which])
    periods.append(between[which] + step * own[which])
    place, period = np.concatenate(places), np.concatenate(periods)
    order = np.lexsort((place, period))
    place, period = place[order], period[order]
    goes_on = (np.diff(place) <= 1) & (np.diff(period) == 0)
    starts = np.append(True, ~goes_on)[: len(place)]
    return place[starts], period[starts]


def _extend(names: list[np.ndarray], at: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last-but-one word position of the stretches around ``at`` that keep their ``period``."""
    size = len(names[0])
    start, end = at.copy(), at + period
    for level in range(len(names) - 1, -1, -1):
        width = 1 << level
        here = names[level][np.minimum(end - period, size - 1)]
        there = np.where(end < size, names[level][np.minimum(end, size - 1)], -2)
        end += width * ((here >= 0) & (here == there))
        before = start - width
        here = np.where(before >= 0, names[level][np.maximum(before, 0)], -2)
        there = names[level][np.maximum(before, 0) + period]
        start -= width * ((here >= 0) & (here == there))
    return start, end


def find_runs(words: np.ndarray, min_length: int = MIN_LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every maximal run in a sequence of word codes.

    A run is at least ``min_length`` words and two periods long. Runs come by start, then period.
    """
    size = len(words)
    none = np.zeros(0, np.int64)
    at, keys = np.arange(size), words.astype(np.int64)
    names, starts, periods = [], [none], [none]
    while len(at):
        width = 1 << len(names)
        named, at, kinds = _name(keys, at, size)
        names.append(named)
        if len(at) and 3 * width >= min_length:
            place, period = _proposals(at, kinds, width)
            starts.append(place)
            periods.append(period)
        at = np.flatnonzero(named[: max(size - width, 0)] >= 0)
        at = at[named[at + width] >= 0]
        keys = named[at].astype(np.int64) * (size + 1) + named[at + width]
    at, period = np.concatenate(starts), np.concatenate(periods)
    if not len(at):
        return none, none, none
    start, end = _extend(names, at, period)
    long = end - start >= np.maximum(min_length, 2 * period)
    start, end, period = start[long], end[long], period[long]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    # The same stretch also has every multiple of its period.
    least = np.append(True, (start[1:] != start[:-1]) | (end[1:] != end[:-1]))[: len(start)]
    start, end, period = start[least], end[least], period[least]
    order = np.lexsort((period, start))
    return start[order], (end - start)[order], period[order]


def _runs_of(texts: list[bytes | None]) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and each text without the repeats."""
    words = [(text or b"").split() for text in texts]
    lengths = np.array([len(one) for one in words], np.int64)
    edges = np.append(0, np.cumsum(lengths))
    everything = np.empty(edges[-1], object)
    for first, one in zip(edges, words):
        everything[first : first + len(one)] = one
    codes, kinds = pd.factorize(everything)
    owner = np.repeat(np.arange(len(texts)), lengths)
    start, length, period = find_runs(owner * len(kinds) + codes)
    dropped = np.zeros(len(everything) + 1, np.int64)
    np.add.at(dropped, start + period, 1)
    np.add.at(dropped, start + length, -1)
    kept = np.cumsum(dropped)[:-1] == 0
    collapsed = [b" ".join(everything[a:b][kept[a:b]]) for a, b in zip(edges, edges[1:])]
    runs = pa.StructArray.from_arrays(
        [pa.array(start - edges[owner[start]]), pa.array(length), pa.array(period)], ["start", "length", "period"]
    )
    return pa.ListArray.from_arrays(np.searchsorted(start, edges).astype(np.int32), runs), pa.array(collapsed, pa.binary())


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").to_pylist()
        # A word takes at least two bytes, its separator included.
        volume = np.cumsum([len(text or b"") // 2 for text in texts])
        cuts = np.searchsorted(volume, np.arange(BATCH_WORDS, volume[-1] + BATCH_WORDS, BATCH_WORDS)) if texts else []
        for first, last in zip([0, *cuts], [*cuts, len(texts)]):
            if first < last:
                runs, collapsed = _runs_of(texts[first:last])
                ids = batch.column("doc_id").slice(first, last - first)
                yield pa.RecordBatch.from_arrays([ids, runs, collapsed], ["doc_id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, the text's ``runs`` and the ``collapsed`` text, for every row of ``docs``.

    A run is a stretch of words that repeats with a period: at least 12 words, at least two
    periods, and not extendable. ``runs`` has the number of its first word, its length and its smallest
    period, by start, then period. ``collapsed`` is the text without those words that a run merely
    repeats, so each run is left with its first period.

    A null or blank text has no runs and an empty collapsed text. Rows that repeat an id, or have
    none, stay rows of their own. Columns other than ``doc_id`` and ``text`` are not read.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        _runs, f"doc_id {id_type}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed binary"
    )
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))
