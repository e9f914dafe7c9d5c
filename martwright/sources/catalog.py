"""Source catalog: check each source against its declared schema, register it
under its two-part ``group.table`` name, and publish views and tables."""

from __future__ import annotations

import uuid
from multiprocessing.pool import ThreadPool
from typing import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.sources.tables import SCHEMAS, SOURCE_GROUPS, table_path


class SchemaMismatchError(ValueError):
    """A source file lacks a declared column or holds it under another type."""


def check_schema(actual: StructType, declared: StructType, what: str) -> None:
    """Raise :class:`SchemaMismatchError` unless every declared column exists with its type."""
    found = {f.name.lower(): f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        got = found.get(field.name.lower())
        if got is None:
            problems.append(f"missing column {field.name}")
        elif got != field.dataType:
            problems.append(f"column {field.name} is {got.simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatchError(f"{what}: " + "; ".join(problems))


def check_files(df: DataFrame, declared: StructType, what: str) -> None:
    """:func:`check_schema` for each Parquet file that ``df`` reads, as one file may lack what the others have.

    Only footers are read, each by a small job of its own, several at a time.
    """
    def check(file: str) -> None:
        check_schema(df.sparkSession.read.parquet(file).schema, declared, f"{what}, file {file}")

    with ThreadPool(16) as pool:
        pool.map(check, df.inputFiles())


def ensure_database(spark: SparkSession, name: str, location_root: str | None = None) -> None:
    """Create a database if missing, optionally placed under ``location_root``."""
    where = f" LOCATION '{location_root.rstrip('/')}/{name}.db'" if location_root else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{where}")


def read_source(spark: SparkSession, group: str, table: str) -> DataFrame:
    """Scan a registered source by its two-part name."""
    return spark.table(f"`{group}`.`{table}`")


def register_source(spark: SparkSession, group: str, table: str, path: str, schema: str,
                    location_root: str | None = None) -> DataFrame:
    """Check a Parquet source against its declared schema and register it as ``group.table``.

    The check reads only file metadata, of every file. The registered table is external: it
    points at ``path`` and carries the declared schema, so every later scan
    reads it without inference and with the declared types.
    """
    declared = StructType.fromDDL(schema)
    found = spark.read.parquet(path)
    check_schema(found.schema, declared, f"{group}.{table} at {path}")
    check_files(found, declared, f"{group}.{table}")
    ensure_database(spark, group, location_root)
    spark.sql(f"DROP TABLE IF EXISTS `{group}`.`{table}`")
    spark.catalog.createTable(f"`{group}`.`{table}`", path=path, source="parquet", schema=declared)
    return read_source(spark, group, table)


def register_lending_sources(spark: SparkSession, data_dir: str, location_root: str | None = None,
                             tables: Iterable[str] | None = None) -> DataFrame:
    """Register every lending source found in ``data_dir``; one row per source with its row count.

    Columns: ``source_group, table_name, rows``. Registration fails on the
    first source whose file does not match its declared schema. The counts
    are computed by one job over all sources.
    """
    parts = []
    for table in (tables or SOURCE_GROUPS):
        group = SOURCE_GROUPS[table]
        df = register_source(spark, group, table, table_path(data_dir, table), SCHEMAS[table], location_root)
        parts.append(df.agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(group).alias("source_group"), F.lit(table).alias("table_name"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a model under a name without storing it; later reads resolve the plan."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def materialize_table(df: DataFrame, name: str, location_root: str | None = None) -> DataFrame:
    """Store a model as a table, replacing all earlier contents.

    With ``location_root`` each rebuild is written to a new folder under it
    and the (external) table is re-pointed there only after the write
    succeeded, so readers never see a half-written table and no earlier
    files are deleted. Without it the table is a managed table in the
    session's warehouse, overwritten in place.
    """
    spark = df.sparkSession
    if location_root is None:
        df.write.mode("overwrite").format("parquet").saveAsTable(name)
        return spark.table(name)
    path = f"{location_root.rstrip('/')}/{name.replace('`', '').replace('.', '/')}/build-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    if spark.catalog.tableExists(name) and spark.table(name).dtypes == df.dtypes:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")  # one step: readers always find a table
        spark.catalog.refreshTable(name)
        return spark.table(name)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet", schema=df.schema)
    return spark.table(name)
