"""Exactly-once outputs for streaming aggregations, without a table format.

A streaming aggregation in ``update`` mode emits, per micro-batch, the keys
whose state changed. :class:`KeyedChangelog` is a ``foreachBatch`` sink that
appends those rows under ``batch=<id>/attempt=<token>`` and then records the
attempt in a small commit log. A micro-batch replayed after a failure
(Structured Streaming replays the same input against the same state version)
writes a second attempt with the same rows; readers use one committed
attempt per batch, so every batch counts once. The current value of a key is
its row from the highest committed batch.

Nothing is rewritten in place, so writing is cheap at any state size; the
read cost grows with the number of updates, which the reader reduces with
one partial-aggregated pass keyed like the state.
"""

from __future__ import annotations

import uuid
from typing import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

COMMITS_SCHEMA = "batch bigint, attempt string"


def path_is_missing(err: AnalysisException) -> bool:
    """Whether a read failed only because nothing was written yet; any other failure has to be raised."""
    return "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err)


class KeyedChangelog:
    """Per-batch updated rows of a keyed streaming aggregation, readable as current state."""

    def __init__(self, path: str, keys: Sequence[str], schema: StructType | str):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    @property
    def _data(self) -> str:
        return f"{self.path}/data"

    @property
    def _commits(self) -> str:
        return f"{self.path}/_commits"

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` sink: store this batch's updated rows, then commit the attempt."""
        attempt = uuid.uuid4().hex
        target = f"{self._data}/batch={batch_id}/attempt={attempt}"
        batch.select(*[F.col(f.name) for f in self.schema.fields]).write.mode("errorifexists").parquet(target)
        spark = batch.sparkSession
        spark.createDataFrame([(batch_id, attempt)], COMMITS_SCHEMA).coalesce(1) \
            .write.mode("append").parquet(self._commits)

    def updates(self, spark: SparkSession) -> DataFrame:
        """Every committed update row once, with its ``batch`` number."""
        full = StructType(list(self.schema.fields)).add("batch", LongType()).add("attempt", StringType())
        try:
            commits = spark.read.schema(COMMITS_SCHEMA).parquet(self._commits)
            commits.limit(1).collect()
        except AnalysisException as err:
            if not path_is_missing(err):
                raise
            return spark.createDataFrame([], full).drop("attempt")
        # One committed attempt per batch: a table with one row per batch.
        chosen = commits.groupBy("batch").agg(F.min("attempt").alias("attempt"))
        data = spark.read.schema(full).parquet(self._data)
        return data.join(chosen, ["batch", "attempt"], "left_semi").drop("attempt")

    def current(self, spark: SparkSession) -> DataFrame:
        """Current row per key: the update from the highest committed batch."""
        values = [f.name for f in self.schema.fields if f.name not in self.keys]
        latest = (self.updates(spark).groupBy(*self.keys)
                  .agg(F.max_by(F.struct(*values), "batch").alias("_v")))
        return latest.select(*self.keys, *[F.col(f"_v.{v}").alias(v) for v in values]) \
            .select(*[f.name for f in self.schema.fields])


def append_sink_rows(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Rows committed by a Parquet file sink; its metadata log hides uncommitted files."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if not path_is_missing(err):
            raise
        st = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return spark.createDataFrame([], st)
