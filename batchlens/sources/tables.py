"""Named Parquet tables under one folder, read in batch or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def stream_table(
    spark: SparkSession,
    root: str,
    name: str,
    schema: StructType | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read table ``name`` as a file stream; new files that land in it arrive as new rows.

    ``<root>/<name>.parquet`` may be a single file or a folder of files.  The path is
    given to the file source as a one-element glob, which works for both shapes.
    """
    if schema is None:
        schema = read_table(spark, root, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{root.rstrip('/')}/{{{name}.parquet}}")
