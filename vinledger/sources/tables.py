"""Readers for the input tables, with declared schemas.

The inputs are Parquet tables in one folder: ``log_files`` (one row per
rotated log file), ``market_prices`` (the quote feed), ``skus`` (the nested
product catalog) and ``watchlist`` (SKUs of the inventory report).  Readers
declare their schema, so a drifting file fails fast instead of silently
changing column types, and only the columns a job uses are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vinledger.operators.spread import spread

LOG_FILES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("body", T.StringType()),
])

_ID_NAME = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
])

CATALOG_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("code", T.StringType()),
    T.StructField("product_category", _ID_NAME),
    T.StructField("region", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("country", _ID_NAME),
    ])),
    T.StructField("sub_varietal", _ID_NAME),
    T.StructField("brand", _ID_NAME),
    T.StructField("attribute_json", T.StructType([
        T.StructField("abv", T.DoubleType()),
        T.StructField("bottle_ml", T.DoubleType()),
        T.StructField("year", T.LongType()),
        T.StructField("age", T.LongType()),
        T.StructField("grape_variety", T.StringType()),
        T.StructField("grain_variety", T.StringType()),
        T.StructField("blend", T.StringType()),
        T.StructField("barrel_type", T.StringType()),
    ])),
])

QUOTES_SCHEMA = T.StructType([
    T.StructField("quote_id", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("price_usd", T.DoubleType()),
    T.StructField("venue", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

WATCHLIST_SCHEMA = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("sku", T.StringType()),
])

TABLE_SCHEMAS = {
    "log_files": LOG_FILES_SCHEMA,
    "skus": CATALOG_SCHEMA,
    "market_prices": QUOTES_SCHEMA,
    "watchlist": WATCHLIST_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table from ``tables_dir`` with its declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_log_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_files")


def read_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "skus")


def read_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quote feed; a scan with fewer splits than cores is spread first."""
    return spread(read_table(spark, tables_dir, "market_prices"))


def read_watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "watchlist")


class Tables:
    """Lazy access to the input tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    @property
    def log_files(self) -> DataFrame:
        return read_log_files(self.spark, self.tables_dir)

    @property
    def skus(self) -> DataFrame:
        return read_catalog(self.spark, self.tables_dir)

    @property
    def market_prices(self) -> DataFrame:
        return read_quotes(self.spark, self.tables_dir)

    @property
    def watchlist(self) -> DataFrame:
        return read_watchlist(self.spark, self.tables_dir)
