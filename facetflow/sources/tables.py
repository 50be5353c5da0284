"""Reading the Parquet tables the jobs run on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_dataset(spark: SparkSession, uri: str, fmt: str = "parquet", schema=None, **options) -> DataFrame:
    """Read a published dataset (any Hadoop URI: ``s3a://``, ``hdfs://``, ``file://``)."""
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(uri)
