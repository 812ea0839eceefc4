"""Formatting and translation edge cases."""

from datetime import datetime

from pyspark.sql import functions as F

from postpulse.functions import display as fmt


def test_compact_number_rounds_exact_value_half_up(spark):
    values = [999, 1000, 1150, 1250, 999999, 1000000, -5000, 0, 1050, 2500000]
    df = spark.createDataFrame([(v,) for v in values], "n bigint")
    got = [r[0] for r in df.select(fmt.compact_number(F.col("n"))).collect()]
    assert got == ["999", "1.0K", "1.1K", "1.3K", "1000.0K", "1.0M", "-5000", "0", "1.1K", "2.5M"]


def test_fixed_decimals(spark):
    values = [1.25, -1.25, 1.005, 2.675, 0.125, 965.516, 3.0, 1e6 + 0.5]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    two = [r[0] for r in df.select(fmt.fixed(F.col("x"), 2)).collect()]
    one = [r[0] for r in df.select(fmt.fixed(F.col("x"), 1)).collect()]
    # 1.005 and 2.675 lie just below their halves in binary; 0.125 is an exact tie.
    assert two == ["1.25", "-1.25", "1.00", "2.67", "0.13", "965.52", "3.00", "1000000.50"]
    assert one == ["1.3", "-1.3", "1.0", "2.7", "0.1", "965.5", "3.0", "1000000.5"]


def test_iso_timestamp_fraction_only_when_nonzero(spark):
    df = spark.createDataFrame(
        [(datetime(2024, 1, 30, 21, 5, 9),), (datetime(2024, 1, 30, 21, 5, 9, 100000),), (None,)], "t timestamp"
    )
    got = [r[0] for r in df.select(fmt.iso_timestamp(F.col("t"))).collect()]
    assert got == ["2024-01-30T21:05:09", "2024-01-30T21:05:09.100000", None]


def test_french_datetime_drops_seconds(spark):
    df = spark.createDataFrame([(datetime(2024, 1, 30, 21, 5, 59),)], "t timestamp")
    assert df.select(fmt.french_datetime(F.col("t"))).first()[0] == "30/01/2024 21:05"


def test_non_finite_numbers_become_zero(spark):
    df = spark.createDataFrame([(float("nan"),), (float("inf"),), (float("-inf"),), (None,), (1.5,)], "x double")
    got = [r[0] for r in df.select(fmt.finite_or_zero(F.col("x"), df.schema["x"].dataType)).collect()]
    assert got == [0.0, 0.0, 0.0, 0.0, 1.5]


# A made-up glossary excerpt for the test.
GLOSSARY = {
    "social": "réseau social", "media": "média", "changes": "change", "a": "un", "to": "à", "high": "haut",
}
