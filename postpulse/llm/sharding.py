"""Sharding by histogram sort: exact byte counts below candidate keys place the shard boundaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.operators.ranking import with_position

LOWEST = -(2**63)
# Each refinement looks at 12 more bits of a key, so a probe round returns at most 4096 counts a boundary.
PROBE_BITS = 12


def with_sort_key(df: DataFrame, text: str = "text", row_id: str = "doc_id") -> DataFrame:
    """Add ``size``, ``text_crc32`` and the sort key (``text_key``, ``row_key``).

    ``size`` is the text's UTF-8 bytes plus one for a separator; a null text
    counts no bytes and gets the checksum of an empty one. The first half of
    the key is a hash of the text, so equal texts stand together; the second
    is a hash of the row's id. Columns of these names are replaced.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    return df.withColumns(
        {
            "size": (F.octet_length(content) + 1).cast("long"),
            "text_crc32": F.crc32(content.cast("binary")),
            "text_key": F.xxhash64(content),
            "row_key": F.xxhash64(row_id),
        }
    )


def _probe(keys: DataFrame, boundaries: list[dict]) -> list[dict]:
    """Count the bytes of every probe interval of the open boundaries and narrow them once."""
    group = F.lit(None).cast("int")
    bin_ = F.lit(None).cast("long")
    cells = sorted({(b["level"], b["text_key"], b["low"], b["bits"]) for b in boundaries})
    for index, (level, text_key, low, bits) in reversed(list(enumerate(cells))):
        key = F.col("text_key" if level == 0 else "row_key")
        inside = F.lit(True) if level == 0 else F.col("text_key") == F.lit(text_key)
        if bits:
            inside &= F.shiftright(key, 64 - bits) == F.lit(low >> (64 - bits))
        step = max(0, 64 - bits - PROBE_BITS)
        group = F.when(inside, F.lit(index)).otherwise(group)
        bin_ = F.when(inside, F.shiftright(key, step)).otherwise(bin_)
    counted = (
        keys.select(group.alias("cell"), bin_.alias("bin"), "text_key", "row_key", "size")
        .where(F.col("cell").isNotNull())
        .groupBy("cell", "bin")
        .agg(
            F.sum("size").alias("bytes"),
            F.min("text_key").alias("first_text"),
            F.max("text_key").alias("last_text"),
            F.min("row_key").alias("first_row"),
            F.max("row_key").alias("last_row"),
        )
        .collect()
    )
    by_cell: dict[int, list] = {}
    for row in sorted(counted, key=lambda r: (r["cell"], r["bin"])):
        by_cell.setdefault(row["cell"], []).append(row)
    narrowed = []
    for boundary in boundaries:
        cell = cells.index(
            (boundary["level"], boundary["text_key"], boundary["low"], boundary["bits"])
        )
        below = boundary["below"]
        for row in by_cell[cell]:
            if below + row["bytes"] >= boundary["target"] or row is by_cell[cell][-1]:
                break
            below += row["bytes"]
        narrowed.append(_narrow(boundary, row, below))
    return narrowed


def _narrow(boundary: dict, row, below: int) -> dict:
    """The boundary after its interval shrank to the keys of ``row``, with ``below`` bytes before them."""
    level, step = boundary["level"], max(0, 64 - boundary["bits"] - PROBE_BITS)
    found = boundary | {
        "below": below,
        "bytes": row["bytes"],
        "bits": 64 - step,
        "low": row["bin"] << step,
        # The two places where the boundary may stand: before the interval's first key or after its last.
        "before": (row["first_text"], LOWEST if level == 0 else row["first_row"]),
        "after": (row["last_text"], None if level == 0 else row["last_row"]),
    }
    if level == 0 and row["first_text"] == row["last_text"]:
        # One text fills the interval: go on among its copies.
        found |= {"level": 1, "text_key": row["first_text"], "low": 0, "bits": 0}
        found["single"] = row["first_row"] == row["last_row"]
    else:
        found["single"] = level == 1 and row["first_row"] == row["last_row"]
    return found


def splitters(keys: DataFrame, shards: int, tolerance: float) -> list[tuple]:
    """Boundaries between ``shards`` runs of the sort order, each holding nearly the same bytes.

    ``keys`` has ``text_key``, ``row_key`` and ``size``. Every round counts
    exact bytes between probes on the executors; the driver receives counts
    only. A boundary is settled once it stands within ``tolerance`` of a
    shard's bytes, or between two single rows. A boundary is a pair of keys and
    whether rows equal to it belong before it.
    """
    total = keys.agg(F.sum("size")).first()[0]
    if not total:
        return []
    share = total / shards
    start = {"level": 0, "text_key": 0, "low": 0, "bits": 0, "below": 0}
    open_ = [start | {"index": i, "target": share * i} for i in range(1, shards)]
    settled = {}
    while open_:
        later = []
        for boundary in _probe(keys, open_):
            if boundary["single"] or boundary["bytes"] <= 2 * tolerance * share:
                middle = boundary["below"] + boundary["bytes"] / 2
                first = boundary["target"] <= middle
                key = boundary["before"] if first else boundary["after"]
                settled[boundary["index"]] = (*key, first)
            else:
                later.append(boundary)
        open_ = later
    return [settled[i] for i in sorted(settled)]


def shard_number(boundaries: list[tuple]) -> Column:
    """The number of boundaries at or below a row's sort key."""
    shard = F.lit(0)
    for text_key, row_key, inclusive in boundaries:
        text, row = F.col("text_key"), F.col("row_key")
        if row_key is None:
            past = text > F.lit(text_key)
        else:
            beyond = row >= F.lit(row_key) if inclusive else row > F.lit(row_key)
            past = (text > F.lit(text_key)) | ((text == F.lit(text_key)) & beyond)
        shard = shard + past.cast("int")
    return shard


def histogram_sort(keyed: DataFrame, shards: int = 16, tolerance: float = 0.01) -> DataFrame:
    """Sort rows by key into ``shards`` runs of nearly equal bytes; add ``shard`` and ``slot``.

    ``keyed`` comes from :func:`with_sort_key`. Copies of a text share a shard,
    unless together they outweigh twice the ``tolerance``: such a group may be
    divided, by row id. Rows that agree in text and id are never divided.
    ``slot`` numbers the rows of a shard from 0 in sort order. The rows
    themselves are exchanged once, after the boundaries are known. An empty
    table gives an empty result; surplus columns are kept.
    """
    keys = keyed.select("text_key", "row_key", "size").checkpoint()
    placed = with_position(
        keyed.withColumn("shard", shard_number(splitters(keys, shards, tolerance))),
        ["text_key", "row_key"],
        "slot",
    )
    # One row for each shard.
    starts = placed.groupBy("shard").agg(F.min("slot").alias("slot__start"))
    return (
        placed.join(F.broadcast(starts), "shard")
        .withColumn("slot", F.col("slot") - F.col("slot__start"))
        .drop("slot__start", "text_key", "row_key")
    )
