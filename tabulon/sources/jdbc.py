"""Database tables over JDBC. Credentials and the driver jar come from the caller's configuration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Scan a table; with a partition column and bounds the scan runs as ``num_partitions`` parallel queries."""
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions, properties=properties or {})
    return spark.read.jdbc(url, table, properties=properties or {})


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Replace a table with the rows of ``df``."""
    df.write.jdbc(url, table, mode="overwrite", properties=properties or {})
