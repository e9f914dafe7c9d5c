"""Versioned reports in key buckets: a refresh of some keys rewrites only the buckets that hold them.

Layout under ``root``::

    <root>/<report>/v000007-<token>/_bucket=12/   the buckets that version 7 wrote
    <root>/<report>/_versions/                    one row per version: where each of its buckets lies

As with :mod:`martwright.sources.snapshots`, a version counts only once its row is
logged, nothing is overwritten or deleted, and one writer per report is assumed.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.refresh import replace_by_key
from martwright.operators.relational import restrict_to_keys

VERSIONS_SCHEMA = "version bigint, buckets map<int,string>, published_at timestamp_ntz"


class BucketedReport:
    """One report of distinct rows, dealt into ``buckets`` by a hash of the column ``key``.

    The number of buckets must stay the same for a report; choose it so that one bucket of the full
    report is worth rewriting for a single key.
    """

    def __init__(self, spark: SparkSession, root: str, report: str, schema: str, key: str, buckets: int = 256):
        self.spark, self.path, self.schema, self.key, self.buckets = spark, f"{root.rstrip('/')}/{report}", schema, key, buckets

    def _bucket(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def versions(self) -> DataFrame:
        """Every published version with the folder of each of its buckets."""
        try:
            return self.spark.read.schema(VERSIONS_SCHEMA).parquet(f"{self.path}/_versions")
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], VERSIONS_SCHEMA)

    def _current(self) -> tuple[int, dict[int, str]]:
        row = self.versions().orderBy(F.col("version").desc()).first()
        return (row["version"], row["buckets"]) if row else (0, {})

    def _read(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def read(self) -> DataFrame:
        """The published version; no rows before the first."""
        return self._read(sorted(self._current()[1].values()))

    def _publish(self, rows: DataFrame, version: int, others: dict[int, str]) -> int:
        folder = f"{self.path}/v{version:06d}-{uuid.uuid4().hex[:12]}"
        # Rebalancing writes few files per bucket, and splits a bucket with a hot key over several tasks.
        (rows.withColumn("_bucket", self._bucket(self.key)).hint("rebalance", F.col("_bucket"))
         .write.partitionBy("_bucket").parquet(folder))
        written = self.spark.read.schema("_bucket int").option("basePath", folder).parquet(folder).distinct().collect()
        buckets = others | {r["_bucket"]: f"{folder}/_bucket={r['_bucket']}" for r in written}
        entry = self.spark.createDataFrame([(version, buckets, datetime.now())], VERSIONS_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(f"{self.path}/_versions")
        return version

    def publish(self, rows: DataFrame) -> int:
        """Publish a whole report as the next version, repeated rows once."""
        return self._publish(rows.distinct(), self._current()[0] + 1, {})

    def replace(self, keys: DataFrame, fresh: DataFrame) -> int:
        """Publish a version where the listed keys have the rows of ``fresh`` and all others keep theirs.

        ``keys`` has one column. Listed keys without fresh rows lose their rows, rows without key stay, and
        fresh rows of other keys are left out. Only buckets of listed keys are read and written.
        """
        keys = keys.select(F.col(keys.columns[0]).alias(self.key)).where(F.col(self.key).isNotNull())
        touched = {r["b"] for r in keys.select(self._bucket(self.key).alias("b")).distinct().collect()}
        version, current = self._current()
        prior = self._read(sorted(folder for b, folder in current.items() if b in touched))
        rows = replace_by_key(prior, restrict_to_keys(fresh, keys, self.key).select(*prior.columns), keys, self.key)
        return self._publish(rows, version + 1, {b: folder for b, folder in current.items() if b not in touched})
