"""Named input tables stored as ``<folder>/<name>.parquet``.

Parquet keeps its own schema; callers select the columns they use, so the scan reads only those
(``ReadSchema`` in the plan) and filters are pushed into it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read one input table of a data folder, with a declared schema or its own."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def table_version(spark: SparkSession, data_dir: str, *names: str) -> str:
    """A short tag of the files behind the tables (path, size, time): what is derived from other files gets another tag."""
    tags = []
    for name in names:
        files = read_table(spark, data_dir, name).select("_metadata.file_path", "_metadata.file_size",
                                                         "_metadata.file_modification_time").distinct()
        tags.append(files.agg(F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()[0])
    return hashlib.md5(repr([data_dir, *tags]).encode()).hexdigest()[:16]
