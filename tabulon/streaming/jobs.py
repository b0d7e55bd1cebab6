"""Streaming jobs: product totals from register documents, daily state severity from weather events, daily
pickup demand and daily market prices. Each takes the arriving files' folder, a results folder and a
checkpoint folder, processes everything available and returns the current result."""

from __future__ import annotations

import hashlib

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.calendar import epoch_day
from tabulon.operators import freight, sales
from tabulon.plans import demand, fraud, speech
from tabulon.session import work_path
from tabulon.sources.tables import read_table, table_path
from tabulon.streaming.incremental import current_view, file_stream, run_keyed_aggregate
from tabulon.streaming.logs import append_once


def _table_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    schema = spark.read.parquet(table_path(data_dir, name)).schema
    return file_stream(spark, table_path(data_dir, name) + "*", schema, max_files_per_trigger=max_files)  # a file or a folder


def product_totals_from_stream(spark: SparkSession, docs: DataFrame, output_dir: str, checkpoint_dir: str) -> DataFrame:
    """Product totals kept current over a stream of stored register documents (non-.json files skipped)."""
    items = sales.line_items(sales.json_documents(docs))
    run_keyed_aggregate(items, ["producto"], [F.sum("cantidad").alias("total_quantity"),
                                               F.sum(F.col("cantidad") * F.col("precio_unitario")).alias("total_revenue")],
                        output_dir, checkpoint_dir)
    return current_view(spark, output_dir, ["producto"], ["total_quantity", "total_revenue"],
                        lambda df: df.select("producto", F.col("total_quantity").cast("bigint").alias("total_quantity"),
                                             F.col("total_revenue").cast(sales.TOTAL).alias("total_revenue"))
                        .orderBy(F.col("total_quantity").desc(), F.col("producto").asc_nulls_last()))


def severity_from_stream(spark: SparkSession, events: DataFrame, shipments: DataFrame, output_dir: str,
                         checkpoint_dir: str) -> DataFrame:
    """Daily state severity kept current over a stream of weather events (late events included).

    All states are summed, and those that originate shipments are chosen when the result is read: a state whose first
    shipment comes later has its earlier weather too.
    """
    scored = freight.score_weather_events(events).where(F.col("State").isNotNull() & F.col("FormatDate").isNotNull())
    run_keyed_aggregate(scored, ["State", "FormatDate"], [F.sum("EventSeverity").alias("EventSeverity")],
                        output_dir, checkpoint_dir)
    return current_view(spark, output_dir, ["State", "FormatDate"], ["EventSeverity"],
                        lambda df: df.join(freight.origin_states(shipments), "State", "left_semi"))


def pickups_from_stream(spark: SparkSession, requests: DataFrame, output_dir: str, checkpoint_dir: str) -> DataFrame:
    """Daily demand per carrier and for all carriers kept current over a stream of pickup requests."""
    series = F.when(F.col("Carrier").isNotNull(), F.array(F.col("Carrier"), F.lit(demand.ALL))).otherwise(
        F.array(F.lit(demand.ALL)))
    tagged = requests.select(F.explode(series).alias("carrier"), F.to_date("PickupDate").alias("day"), "quantity")
    run_keyed_aggregate(tagged, ["carrier", "day"], [F.sum("quantity").alias("quantity"),
                                                     F.count(F.lit(1)).alias("requests")],
                        output_dir, checkpoint_dir)
    return current_view(spark, output_dir, ["carrier", "day"], ["quantity", "requests"],
                        lambda df: df.withColumn("quantity", F.col("quantity").cast("bigint")))


def prices_from_stream(spark: SparkSession, ticks: DataFrame, output_dir: str, checkpoint_dir: str) -> DataFrame:
    """Daily mean weighted price per market kept current over a stream of trade intervals."""
    vals = ticks.where(F.col("Weighted_Price").isNotNull()).select(
        "market", epoch_day("Timestamp").alias("day"), "Weighted_Price")
    run_keyed_aggregate(vals, ["market", "day"], [F.sum("Weighted_Price").alias("_sum"),
                                                  F.count(F.lit(1)).alias("ticks")],
                        output_dir, checkpoint_dir)
    return current_view(spark, output_dir, ["market", "day"], ["_sum", "ticks"],
                        lambda df: df.select("market", "day", (F.col("_sum") / F.col("ticks")).alias("price"),
                                             "ticks"))


def transcripts_from_stream(replies: DataFrame, log_dir: str, checkpoint_dir: str) -> DataFrame:
    """(response_id, clip_path, seq, text): the log of recognised segments, carried on with the speech replies that arrived since."""
    heard = replies.where("service = 'speech'").select("response_id", "clip_path", "seq", speech.recognised_text().alias("text"))
    return append_once(heard.where("text != ''"), "response_id", log_dir, checkpoint_dir)


def fraud_alerts_from_stream(payments: DataFrame, model: PipelineModel | None, log_dir: str, checkpoint_dir: str) -> DataFrame:
    """(payment_id, account_id, amount, probability): the log of payments that a fitted fraud model finds more likely than not.

    Without a model there are no alerts, and nothing is taken from the stream.
    """
    if model is None:
        return payments.sparkSession.createDataFrame([], "payment_id long, account_id long, amount decimal(12,2), probability double")
    given = payments.select("payment_id", "account_id", F.col("amount").alias("given"), *fraud.NUMERIC, *fraud.CATEGORICAL)
    scored = model.transform(fraud.features(given)).withColumn("chance", F.get(vector_to_array("probability"), F.lit(1)))
    alerts = scored.where("chance > 0.5").select("payment_id", "account_id", F.col("given").alias("amount"), F.col("chance").alias("probability"))
    return append_once(alerts, "payment_id", log_dir, checkpoint_dir)


def _run_dirs(spark: SparkSession, name: str, data_dir: str) -> tuple[str, str]:
    """Results and progress of a stream over a data folder: the same at every call, so that only new files are read."""
    tag = hashlib.md5(data_dir.encode()).hexdigest()[:12]
    base = work_path(spark, "streams", name, tag)
    return base + "/results", base + "/checkpoint"


def product_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product totals over the register documents that have arrived so far."""
    out, ckpt = _run_dirs(spark, "product_totals", data_dir)
    return product_totals_from_stream(spark, _table_stream(spark, data_dir, "register_docs"), out, ckpt)


def weather_severity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily state severity over the weather events that have arrived so far."""
    out, ckpt = _run_dirs(spark, "weather_severity", data_dir)
    ships = read_table(spark, data_dir, "shipments").select("OrgState")
    return severity_from_stream(spark, _table_stream(spark, data_dir, "weather_events"), ships, out, ckpt)


def pickup_daily_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily demand per carrier over the pickup requests that have arrived so far."""
    out, ckpt = _run_dirs(spark, "pickup_daily", data_dir)
    return pickups_from_stream(spark, _table_stream(spark, data_dir, "pickup_requests"), out, ckpt)


def price_daily_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean prices over the trade intervals that have arrived so far."""
    out, ckpt = _run_dirs(spark, "price_daily", data_dir)
    return prices_from_stream(spark, _table_stream(spark, data_dir, "price_ticks"), out, ckpt)


def transcript_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every recognised speech segment once, as far as replies have arrived."""
    return transcripts_from_stream(_table_stream(spark, data_dir, "service_responses"), *_run_dirs(spark, "transcript_log", data_dir))


def fraud_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every suspicious card payment once, as far as payments have arrived, by the saved fraud forest."""
    return fraud_alerts_from_stream(_table_stream(spark, data_dir, "card_payments"), fraud.saved_forest(spark, data_dir),
                                    *_run_dirs(spark, "fraud_alerts", data_dir))
