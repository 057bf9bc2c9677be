"""Read the stored candle tables with fixed schemas.

A tables folder holds one parquet dataset per table, named ``<table>.parquet``.
Reading with an explicit schema skips inference and keeps types exact
(decimal prices, ``timestamp_ntz`` times); Catalyst prunes columns and pushes
filters into the parquet scan.
"""

from pyspark.sql import DataFrame, SparkSession

from candela import schemas

TABLE_SCHEMAS = {
    "raw_klines": schemas.RAW_KLINES,
    "kline_responses": schemas.KLINE_RESPONSES,
    "run_events": schemas.RUN_EVENTS,
    "load_settings": schemas.LOAD_SETTINGS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_raw_klines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_klines")


def read_kline_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "kline_responses")


def read_run_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "run_events")


def read_load_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "load_settings")


def register_views(spark: SparkSession, tables_dir: str, prefix: str = "") -> list[str]:
    """Register the stored tables of a folder as temporary views named after them."""
    names = []
    for name in TABLE_SCHEMAS:
        read_table(spark, tables_dir, name).createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names
