"""Versioned report snapshots: read the last published version, publish the next.

Layout under ``root``::

    <root>/<report>/v000007-<token>/   Parquet files of version 7
    <root>/<report>/_versions/          one row per published version

A refresh writes its result to a new folder; only when that write has
committed does it append the version's row to ``_versions``. Readers take the
newest logged version, so a run that stops or fails before the switch leaves
the previous version published, readable and unchanged, and a rerun simply
writes another new folder. Nothing is ever overwritten or deleted. One writer
per report is assumed.
"""

from __future__ import annotations

import uuid
from datetime import datetime
from typing import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

VERSIONS_SCHEMA = "version bigint, path string, published_at timestamp_ntz"


class SnapshotStore:
    """Versioned snapshots of reports under a shared folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _log_path(self, report: str) -> str:
        return f"{self.root}/{report}/_versions"

    def published(self, report: str) -> tuple[int, str] | None:
        """``(version, path)`` of the published version, or ``None``."""
        try:
            log = self.spark.read.schema(VERSIONS_SCHEMA).parquet(self._log_path(report))
            row = log.orderBy(F.col("version").desc()).limit(1).collect()
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                return None
            raise
        return (row[0]["version"], row[0]["path"]) if row else None

    def read(self, report: str, schema: str | StructType) -> DataFrame:
        """The published version, or an empty frame of ``schema`` when there is none."""
        return self._read(self.published(report), schema)

    def _read(self, current: tuple[int, str] | None, schema: str | StructType) -> DataFrame:
        if current is None:
            st = StructType.fromDDL(schema) if isinstance(schema, str) else schema
            return self.spark.createDataFrame([], st)
        return self.spark.read.schema(schema).parquet(current[1])

    def read_version(self, report: str, version: int, schema: str | StructType) -> DataFrame:
        """An earlier version, or an empty frame of ``schema`` for a version that was never published."""
        if self.published(report) is None:
            return self._read(None, schema)
        log = self.spark.read.schema(VERSIONS_SCHEMA).parquet(self._log_path(report))
        row = log.where(F.col("version") == version).first()
        return self._read(row and (row["version"], row["path"]), schema)

    def publish(self, report: str, df: DataFrame, after: int | None = None) -> int:
        """Write ``df`` as a new version, then make it the published one.

        ``after`` is the version the caller read as prior (``0`` for none);
        without it the published version is looked up.
        """
        if after is None:
            current = self.published(report)
            after = 0 if current is None else current[0]
        return self._publish(report, df, after + 1)[0]

    def _publish(self, report: str, df: DataFrame, version: int) -> tuple[int, str]:
        path = f"{self.root}/{report}/v{version:06d}-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(path)
        entry = self.spark.createDataFrame([(version, path, datetime.now())], VERSIONS_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self._log_path(report))
        return version, path

    def refresh(self, report: str, schema: str | StructType,
                build: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Read the published version as prior, build the next one, publish it and read it back."""
        return self.refresh_versioned(report, schema, build)[1]

    def refresh_versioned(self, report: str, schema: str | StructType,
                          build: Callable[[DataFrame], DataFrame]) -> tuple[int, DataFrame]:
        """:meth:`refresh`, also returning the version it published."""
        current = self.published(report)
        prior = self._read(current, schema)
        published = self._publish(report, build(prior), 1 if current is None else current[0] + 1)
        return published[0], self._read(published, schema)
