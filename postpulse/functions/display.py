"""Display formatting as column expressions: fixed decimals, compact counts,
ISO and French-style dates, French status labels and non-finite scrubbing.

Everything here is a built-in Spark expression so that formatting runs inside
whole-stage code generation next to the query that feeds it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# French label and CSS-style slug of each trend status; other statuses pass through.
STATUS_LABELS = {"rising": "en hausse", "emerging": "émergent", "normal": "normal"}
STATUS_SLUGS = {"rising": "en-hausse", "emerging": "emergent", "normal": "normal"}

COMPACT_STEPS = [(1_000_000, "M"), (1_000, "K")]


def fixed(x: Column, decimals: int) -> Column:
    """``x`` with exactly ``decimals`` decimals, rounding the exact double value, halves up.

    Only an exact binary tie can be decided differently by half-even and
    half-up rounding; such a value times 2^(decimals+1) is an odd integer.
    Those are rounded half-up first; every other value already has a unique
    nearest decimal, which ``format_number`` finds from the exact value.
    """
    scaled = x * F.lit(float(2 ** (decimals + 1)))
    tie = (scaled == F.floor(scaled)) & (F.pmod(scaled, F.lit(2.0)) == F.lit(1.0))
    value = F.when(tie, F.round(x, decimals)).otherwise(x)
    pattern = "0." + "0" * decimals if decimals > 0 else "0"
    return F.call_function("format_number", value.cast("double"), F.lit(pattern))


def compact_number(n: Column) -> Column:
    """1.2M / 3.4K style count; plain digits below one thousand (negatives included)."""
    expr = None
    for step, suffix in COMPACT_STEPS:
        cond = n >= F.lit(step)
        text = F.concat(fixed(n / F.lit(float(step)), 1), F.lit(suffix))
        expr = F.when(cond, text) if expr is None else expr.when(cond, text)
    return expr.otherwise(n.cast("bigint").cast("string"))


def iso_timestamp(ts: Column) -> Column:
    """ISO-8601 text without zone; six fraction digits unless the fraction is zero."""
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    fraction = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    return F.when(
        fraction != 0, F.concat(base, F.lit("."), F.date_format(ts, "SSSSSS"))
    ).otherwise(base)


def french_datetime(ts: Column) -> Column:
    """Day-first date and time to the minute, seconds dropped: ``30/01/2024 21:05``."""
    return F.date_format(ts, "dd/MM/yyyy HH:mm")


def status_label(status: Column) -> Column:
    mapping = F.create_map(*[F.lit(v) for kv in STATUS_LABELS.items() for v in kv])
    return F.coalesce(F.try_element_at(mapping, status), status)


def status_slug(status: Column) -> Column:
    mapping = F.create_map(*[F.lit(v) for kv in STATUS_SLUGS.items() for v in kv])
    return F.coalesce(F.try_element_at(mapping, status), status)


def finite_or_zero(c: Column, data_type: T.DataType) -> Column:
    """Null, NaN and infinite numbers become 0; other values pass unchanged."""
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        bad = c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf")))
        return F.when(bad, F.lit(0.0)).otherwise(c)
    return F.coalesce(c, F.lit(0).cast(data_type))


def clean_for_json(schema: T.StructType) -> list[Column]:
    """Per-column expressions for a web document: numbers scrubbed, timestamps as ISO text."""
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.NumericType):
            cols.append(finite_or_zero(c, field.dataType).alias(field.name))
        elif isinstance(field.dataType, T.TimestampType):
            cols.append(iso_timestamp(c).alias(field.name))
        else:
            cols.append(c)
    return cols


def json_document(cols: list[Column]) -> Column:
    """One JSON object per row with null fields written out as null."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
