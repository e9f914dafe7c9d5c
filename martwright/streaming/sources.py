"""Streaming reads of the extract tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.sources.tables import SCHEMAS, table_path


def stream_path(path: str) -> str:
    """A glob that matches exactly ``path``, whether it is one file or a folder of parts.

    The file stream source needs a folder or a glob; a one-character class
    on the last letter turns a plain path into a glob matching only itself.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving under ``path`` as a stream, under a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """One table of a data folder read as a stream."""
    return read_stream(spark, stream_path(table_path(data_dir, name)), SCHEMAS[name], max_files_per_trigger)
