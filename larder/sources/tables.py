"""Declared schemas and typed loaders for the stored tables.

Each table is one Parquet dataset ``<base>/<name>.parquet``. Tables are read with the
schema declared here, never an inferred one, so a changed upstream file fails loudly
(``strict=True``) instead of silently changing a join key's type.

Order tables are stored with ``double`` money and ``timestamp_ntz`` dates. The typed
views (``load_orders`` and friends) cast money to ``decimal(12,2)`` so sums are exact in
cents, and order dates to ``date``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

# Stored schemas, column for column as written by the producers.
SCHEMAS: dict[str, str] = {
    "us_cities": "city_name string, state_abbr string, geo_location struct<lat: double, lon: double>",
    "recipe_tags": "tag_id bigint, tag_property string",
    "supplier_info": "supplier_id bigint, supplier_name string, supplier_city string, supplier_state string",
    "customer_data": "customer_id bigint, first_name string, last_name string, email string",
    "customer_address": "address_id bigint, customer_id bigint, customer_city string, customer_state string",
    "customer_survey": "customer_id bigint, tag_id bigint, is_active boolean",
    "recipe": "recipe_id bigint, recipe_name string, tag_list array<string>, minutes bigint, description string",
    "website_activity": "event_id bigint, session_id string, event_timestamp timestamp_ntz, event_details string",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp_ntz, o_orderpriority string"
    ),
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double, "
        "l_extendedprice double, l_discount double, l_tax double, l_returnflag string, "
        "l_linestatus string, l_shipdate timestamp_ntz"
    ),
}

# The raw tables of the recipe business, profiled together after each load.
RAW_TABLES = (
    "us_cities",
    "recipe_tags",
    "supplier_info",
    "customer_data",
    "customer_address",
    "customer_survey",
    "recipe",
    "website_activity",
)

MONEY = "decimal(12,2)"


class SchemaMismatch(ValueError):
    """A stored table does not have the declared columns and types."""


def schema_of(name: str) -> StructType:
    return _parse_datatype_string(SCHEMAS[name])


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def _shape(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(spark: SparkSession, base: str, name: str) -> None:
    """Raise ``SchemaMismatch`` unless the stored footer matches the declared schema.

    Only Parquet footers are read; no data is scanned.
    """
    stored = spark.read.parquet(table_path(base, name)).schema
    declared = schema_of(name)
    if _shape(stored) != _shape(declared):
        raise SchemaMismatch(
            f"{name}: stored {_shape(stored)} differs from declared {_shape(declared)}"
        )


def load(spark: SparkSession, base: str, name: str, strict: bool = False) -> DataFrame:
    """Read one stored table with its declared schema."""
    if strict:
        check_schema(spark, base, name)
    return spark.read.schema(schema_of(name)).parquet(table_path(base, name))


def typed_customer(customer: DataFrame) -> DataFrame:
    return customer


def typed_orders(orders: DataFrame) -> DataFrame:
    """Order dates as ``date`` (the stored value is a midnight timestamp)."""
    return orders.withColumn("o_orderdate", F.to_date("o_orderdate"))


def typed_lineitem(lineitem: DataFrame) -> DataFrame:
    """Quantity and price as exact two-decimal numbers."""
    return lineitem.withColumns(
        {
            "l_quantity": F.col("l_quantity").cast(MONEY),
            "l_extendedprice": F.col("l_extendedprice").cast(MONEY),
        }
    )


def load_orders(spark: SparkSession, base: str) -> DataFrame:
    return typed_orders(load(spark, base, "orders"))


def load_lineitem(spark: SparkSession, base: str) -> DataFrame:
    return typed_lineitem(load(spark, base, "lineitem"))


def load_customer(spark: SparkSession, base: str) -> DataFrame:
    return typed_customer(load(spark, base, "customer"))
