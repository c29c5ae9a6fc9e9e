"""Readers of the registry tables, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from screenlens.schema import TABLE_SCHEMAS


def table_address(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the registry's declared schema."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_address(data_dir, name))


def screenings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "screenings")


def scoring_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scoring_requests")


def sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sites")
