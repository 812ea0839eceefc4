"""The command-line runner writes a job's whole result."""

from postpulse.__main__ import JOBS, main


def test_cli_writes_result(spark, sf0001, scratch):
    assert main(["timeline", sf0001, "--out", f"{scratch}/timeline", "--hours", "48"]) == 0
    written = spark.read.parquet(f"{scratch}/timeline")
    assert written.columns == ["hour", "count", "total_score"]
    assert written.count() == JOBS["timeline"](spark, sf0001, hours=48).count()
