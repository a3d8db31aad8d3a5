"""Readers for the input tables: declared schema, trimmed column names, NaN -> NULL.

Every job takes the folder that holds the tables (``<dir>/<name>.parquet``) as an
argument; nothing here names a fixed location.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickpanel.functions.exprs import nan_to_null
from tickpanel.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def trim_columns(df: DataFrame) -> DataFrame:
    """Strip blanks around column names (headers written with padding)."""
    return df.toDF(*[c.strip() for c in df.columns])


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one input table with its declared columns and types.

    Columns are found by their trimmed names, so a padded header is read like any other; a missing column raises
    ValueError.  CSV files have a header, and cells that don't fit their type become NULL, as does NaN.  Columns that have
    their declared type already are read as they are, so pruning and filter pushdown reach the files.
    """
    schema, path = SCHEMAS[name], table_path(data_dir, name, fmt)
    df = spark.read.option("header", True).csv(path) if fmt == "csv" else spark.read.parquet(path)
    real = {c.strip(): c for c in df.columns}
    if missing := [f.name for f in schema.fields if f.name not in real]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    kinds = {c.name: c.dataType for c in df.schema.fields}

    def column(field: T.StructField) -> Column:
        source = real[field.name]
        col = F.col(f"`{source}`")
        if kinds[source] != field.dataType:
            col = col.try_cast(field.dataType)
        return nan_to_null(col).cast(field.dataType) if isinstance(field.dataType, (T.DoubleType, T.FloatType)) else col

    return df.select(*[column(f).alias(f.name) for f in schema.fields])


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a parquet table with the schema stored in the file (for schema checks)."""
    return spark.read.parquet(table_path(data_dir, name))


def sector_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """mack -> sector for tickers whose sector_id names a known sector.

    Tickers are one row per mack; the sector table is a fixed dimension of a
    handful of rows and is broadcast.  Tickers themselves grow with the data,
    so their join strategy is left to Spark's size-checked broadcast threshold.
    """
    tickers = read_table(spark, data_dir, "tickers").select("mack", "sector_id")
    sectors = read_table(spark, data_dir, "sectors").select("sector_id", "sector")
    return tickers.join(F.broadcast(sectors), "sector_id", "inner").select("mack", "sector")
