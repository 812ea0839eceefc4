"""Words and samples shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are separated by blanks and the control characters from tab to carriage return.
SPACES = r"[ \t-\r]+"


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for a null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def window_hashes(words_column: str, width: int) -> Column:
    """A 64-bit hash for each run of ``width`` words, in text order; none for shorter texts.

    ``words_column`` names a column of word arrays that an earlier projection made.
    """
    count = F.size(words_column)
    return F.when(
        count >= width,
        F.transform(
            F.sequence(F.lit(1), count - (width - 1)),
            lambda at: F.xxhash64(F.slice(F.col(words_column), at, width)),
        ),
    ).otherwise(F.array().cast("array<bigint>"))


def bounded_sample(keys: DataFrame, by: str, rows: int) -> DataFrame:
    """At most ``rows`` rows of a narrow table, chosen by the hash of ``by``; small enough to broadcast."""
    return F.broadcast(keys.orderBy(F.xxhash64(by), by).limit(rows))


def with_computed(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns that are computed once for each row, replacing any of the same name.

    The optimiser may move a plain column's expression into every place that
    uses it, filters and the inside of array functions included, where it would run once
    for each word. It does not look through a generator.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    kept = [df[name] for name in df.columns if name not in columns]
    return df.select(*kept, F.inline(F.array(values)))
