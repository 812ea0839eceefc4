"""Merging the small files that many appends leave in a partitioned store.

A store lives in versions under one root folder, with a pointer to the current one. Compaction writes a
whole new version and moves the pointer as its last step, so readers see the old files or the
new ones, also after a stop midway. Old versions stay for those who still read them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.sources.pointers import current_location, record_current
from postpulse.sources.tables import path_exists, read_parquet

SMALL_BYTES = 128 << 20
# New files have one to two times this size. One task writes each, and its rows take several times as much there.
# They are well above half the small size even where rows are dealt unevenly.
FILE_BYTES = 96 << 20


@dataclass
class VersionedStore:
    """A store under ``root``: rows of ``schema``, in folders by ``partitions`` and then by append.

    ``append_column`` names the partition that tells appends apart, and ``spread_by`` the columns whose hash deals the rows
    of a large partition out to several files. Appends go to the current ``location`` and must not
    run during a compaction.
    """

    root: str
    schema: T.StructType
    partitions: list[str]
    append_column: str
    spread_by: list[str]

    def location(self, spark: SparkSession) -> str:
        """The folder of the current version, for readers and appends."""
        return current_location(spark, f"{self.root}/current", f"{self.root}/first")

    def read(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, self.location(spark))

    def _read(self, spark: SparkSession, location: str) -> DataFrame:
        if not path_exists(spark, location):
            return spark.createDataFrame([], self.schema)
        return read_parquet(spark, self.schema, location, keep=tuple(self.partitions))

    def _place(self) -> Column:
        return F.concat_ws("/", *[F.coalesce(F.col(name).cast("string"), F.lit("")) for name in self.partitions])

    def files(self, spark: SparkSession) -> DataFrame:
        """The data files of the current version: size and partition. Only the listing is read."""
        return self._files(spark, self.location(spark))

    def _files(self, spark: SparkSession, location: str) -> DataFrame:
        if not path_exists(spark, location):
            return spark.createDataFrame([], "length long, place string")
        listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(location)
        return listed.select("length", self._place().alias("place"))

    def compact(self, spark: SparkSession) -> bool:
        """Merge small files unless no partition has two that are small together; tells whether it did."""
        merged = self._merged(spark, self.location(spark))
        if merged is None:
            return False
        # Tiny files may shrink so much when merged that the new ones are small too; their own sizes are right.
        record_current(spark, f"{self.root}/current", self._merged(spark, merged) or merged)
        return True

    def _merged(self, spark: SparkSession, location: str) -> str | None:
        """A new version of the rows at ``location`` in large files, or None if it has no small ones to merge."""
        sizes = self._files(spark, location).groupBy("place").agg(
            F.sum("length").alias("bytes"), F.sort_array(F.collect_list("length")).alias("lengths")
        )
        if sizes.where(F.expr(f"size(lengths) > 1 and lengths[0] + lengths[1] < {SMALL_BYTES}")).isEmpty():
            return None
        # One row for each partition of the store: how many files it gets, and the number of the first.
        files = F.greatest(F.floor(F.col("bytes") / FILE_BYTES), F.lit(1))
        planned = sizes.select("place", files.alias("files")).withColumn(
            "first_file", F.sum("files").over(Window.orderBy("place")) - F.col("files")
        )
        total = planned.agg(F.sum("files")).first()[0]
        version = uuid.uuid4().hex[:12]
        target = f"{self.root}/version-{version}"
        (
            self._read(spark, location)
            .withColumn("place", self._place())
            .join(F.broadcast(planned), "place")
            .withColumn("file", F.col("first_file") + F.pmod(F.xxhash64(*self.spread_by), F.col("files")))
            .repartitionById(total, F.col("file").cast("int"))
            .drop("place", "file", "files", "first_file")
            .withColumn(self.append_column, F.lit(f"compacted-{version}"))
            .write.partitionBy(*self.partitions, self.append_column)
            .parquet(target)
        )
        return target


COMPACTION_RESULT = "table_name string, rows_before long, rows_after long, files_before long, files_after long"


def compact_stores(spark: SparkSession, stores: dict[str, VersionedStore]) -> DataFrame:
    """Compact named stores; rows and files of each before and after."""
    results = []
    for name, store in stores.items():
        before = store.read(spark).count(), store.files(spark).count()
        store.compact(spark)
        after = store.read(spark).count(), store.files(spark).count()
        results.append((name, before[0], after[0], before[1], after[1]))
    return spark.createDataFrame(results, COMPACTION_RESULT)
