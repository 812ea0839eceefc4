"""A trend store in buckets, of which a merge rewrites only those that it touches.

Topics are dealt to buckets by hash. A manifest names the folder that holds each bucket's current rows. A merge
writes the touched buckets to a new folder, then a new manifest, and moves the pointer to it as its last step:
readers see the whole store before or after the merge. Files of untouched buckets stay where they are.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators.merge import merge_trends
from postpulse.schemas import TREND_STORE, TREND_STORE_COLUMNS
from postpulse.sources.pointers import current_location, record_current


@dataclass
class TrendBuckets:
    """A bucketed trend store under ``root``; the number of ``buckets`` stays fixed for its life."""

    root: str
    buckets: int = 256

    def _bucket(self):
        return F.pmod(F.xxhash64("topic"), F.lit(self.buckets)).cast("int")

    def manifest(self, spark: SparkSession) -> dict[int, str]:
        """The folder of every filled bucket: at most one entry for each bucket."""
        location = current_location(spark, f"{self.root}/current")
        if location is None:
            return {}
        return {row["bucket"]: row["folder"] for row in spark.read.parquet(location).collect()}

    def _read(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        if not folders:
            return spark.createDataFrame([], TREND_STORE)
        return spark.read.schema(TREND_STORE).parquet(*sorted(folders)).select(*TREND_STORE_COLUMNS)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, list(self.manifest(spark).values()))

    def merge(self, run: DataFrame) -> int:
        """Merge stamped trends as :func:`merge_trends` does; returns the number of buckets rewritten."""
        spark, manifest = run.sparkSession, self.manifest(run.sparkSession)
        touched = [row[0] for row in run.select(self._bucket()).distinct().collect()]
        if not touched:
            return 0
        stored = self._read(spark, [manifest[bucket] for bucket in touched if bucket in manifest])
        version = uuid.uuid4().hex[:12]
        folder, listing = f"{self.root}/merge-{version}", f"{self.root}/manifest-{version}"
        (
            merge_trends(stored, run)
            .select(*TREND_STORE_COLUMNS)
            .withColumn("bucket", self._bucket())
            .repartition("bucket")
            .write.partitionBy("bucket")
            .parquet(folder)
        )
        manifest |= {bucket: f"{folder}/bucket={bucket}" for bucket in touched}
        spark.createDataFrame(list(manifest.items()), "bucket int, folder string").coalesce(1).write.parquet(listing)
        record_current(spark, f"{self.root}/current", listing)
        return len(touched)
