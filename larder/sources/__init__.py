"""Sources and sinks: declared schemas, typed loaders, literal relations, table writers."""

from larder.sources.inline import inline_values
from larder.sources.sinks import default_table_root, publish, publish_and_read, read_latest
from larder.sources.tables import (
    RAW_TABLES,
    SCHEMAS,
    SchemaMismatch,
    check_schema,
    load,
    load_customer,
    load_lineitem,
    load_orders,
    schema_of,
    table_path,
)

__all__ = [
    "RAW_TABLES",
    "SCHEMAS",
    "SchemaMismatch",
    "check_schema",
    "default_table_root",
    "inline_values",
    "load",
    "load_customer",
    "load_lineitem",
    "load_orders",
    "publish",
    "publish_and_read",
    "read_latest",
    "schema_of",
    "table_path",
]
