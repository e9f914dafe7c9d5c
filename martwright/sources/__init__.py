"""Storage boundary: declared schemas, typed reads, CSV seeds, the source catalog and snapshots."""

from martwright.sources.catalog import (
    SchemaMismatchError, check_schema, materialize_table, materialize_view, read_source,
    register_lending_sources, register_source)
from martwright.sources.seeds import load_retail_seeds, load_seed
from martwright.sources.snapshots import SnapshotStore
from martwright.sources.tables import SCHEMAS, read_table, read_tables, schema_of, table_path

__all__ = [
    "SCHEMAS", "SchemaMismatchError", "SnapshotStore", "check_schema", "load_retail_seeds",
    "load_seed", "materialize_table", "materialize_view", "read_source", "read_table",
    "read_tables", "register_lending_sources", "register_source", "schema_of", "table_path",
]
