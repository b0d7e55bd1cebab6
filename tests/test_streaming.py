import os

import pytest
from pyspark.sql import functions as F

from conftest import SMALL, same_rows
from tabulon.plans import demand, prices
from tabulon.streaming import jobs
from tabulon.streaming.incremental import file_stream
from tabulon.sources.tables import read_table


def _write_parts(spark, df, folder, parts):
    """Split a table into ``parts`` files that arrive one after another."""
    df = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for p in range(parts):
        df.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("overwrite").parquet(f"{folder}/p{p}")


def test_pickup_stream_survives_restart_and_late_rows(spark, scratch):
    req = read_table(spark, SMALL, "pickup_requests")
    staging, arriving = f"{scratch}/staging", f"{scratch}/arriving"
    _write_parts(spark, req, staging, 3)
    os.makedirs(arriving)
    schema = req.schema
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"

    def arrive(p):
        src = f"{staging}/p{p}"
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                os.link(os.path.join(src, name), os.path.join(arriving, f"p{p}-{name}"))

    arrive(0)
    arrive(1)
    jobs.pickups_from_stream(spark, file_stream(spark, arriving, schema), out, ckpt)
    arrive(2)  # a new run resumes from the checkpoint: only the new file is read
    again = jobs.pickups_from_stream(spark, file_stream(spark, arriving, schema), out, ckpt)
    jobs.pickups_from_stream(spark, file_stream(spark, arriving, schema), out, ckpt)  # nothing new: no change
    final = jobs.current_view(spark, out, ["carrier", "day"], ["quantity", "requests"]).collect()
    assert same_rows(again.collect(), demand.daily_pickup_totals(spark, SMALL).collect())
    assert same_rows(final, again.collect())


@pytest.mark.parametrize("stream, batch, table", [
    (jobs.pickup_daily_stream, demand.daily_pickup_totals, "pickup_requests"),
    (jobs.price_daily_stream, prices.daily_price_means, "price_ticks")])
def test_streams_over_folders_go_on_where_they_stopped(spark, scratch, stream, batch, table):
    rows = read_table(spark, SMALL, table).withColumn("_part", F.pmod(F.monotonically_increasing_id(), F.lit(2)))
    read_table(spark, SMALL, "shipments").write.parquet(f"{scratch}/shipments.parquet")
    for part in range(2):
        rows.where(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(f"{scratch}/{table}.parquet")
        assert same_rows(stream(spark, scratch).collect(), batch(spark, scratch).collect())
    progress = spark.read.parquet(jobs._run_dirs(spark, stream.__name__.removesuffix("_stream"), scratch)[0])
    assert progress.select("batch_id").distinct().count() == 2
