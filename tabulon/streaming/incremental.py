"""Incrementally maintained keyed aggregates.

A stream is aggregated by key with Structured Streaming's state store (one state row per key, so state grows
with the number of keys, not rows) and emitted in update mode. Each micro-batch's updated keys are written to
their own ``batch_id=N`` folder through ``foreachBatch``; a replayed batch (after a failure or restart)
overwrites its own folder, so every input row counts exactly once. No watermark is set: late rows are never
dropped. The current result is the latest version of every key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def file_stream(spark: SparkSession, folder: str, schema, fmt: str = "parquet", glob: str | None = None,
                max_files_per_trigger: int | None = None, options: dict | None = None) -> DataFrame:
    """Files arriving in ``folder`` as a stream (oldest first)."""
    reader = spark.readStream.schema(schema).format(fmt)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(folder)


def run_keyed_aggregate(stream: DataFrame, keys: list[str], aggregates: list[Column], output_dir: str,
                        checkpoint_dir: str, available_now: bool = True, query_name: str | None = None):
    """Start (and with ``available_now`` run to completion) the aggregation of everything not yet processed.

    Restarting with the same ``checkpoint_dir`` resumes from the saved offsets and state.
    """
    aggregated = stream.groupBy(*keys).agg(*aggregates)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_dir}/batch_id={batch_id}")

    writer = (aggregated.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def current_view(spark: SparkSession, output_dir: str, keys: list[str], values: list[str],
                 finish: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Latest emitted value of every key across all batch folders (null keys included)."""
    emitted = spark.read.parquet(output_dir)
    latest = emitted.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    out = latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
    return finish(out) if finish else out
