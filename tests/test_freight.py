import pytest
from pyspark.sql import functions as F

from conftest import ODD, SMALL, duck, same_rows
from tabulon.operators import freight as ops
from tabulon.plans import shipments

WEATHER = "EventId string, Type string, Severity string, StartTime string, State string"
SHIP = ("load_id bigint, OrgState string, DestState string, ShipmentDirection string, ServiceLevel string, "
        "Priorityid int, TotalFreightCost decimal(12,2), MaxFreightClass string, Total_Pieces decimal(10,0), "
        "Total_Pallets decimal(10,0), Total_Weight string, CarrierCode string, Has_Hazmat int, Has_LiftGate int, "
        "is_Holiday int, PickUpDay int, PickUpMonth int, PickupDate string, ConRetraso int")


def ship(load_id, org, day):
    return (load_id, org, "TX", "Inbound", "Std", 1, None, "92.5", None, None, "100", "C1", 0, 0, 0, 0, 1, day, 1)


def test_unusable_events_have_no_severity(spark):
    ev = spark.createDataFrame([("a", "Hail", "Heavy", "2018-11-30 00:00:00", "ME  "), ("b", "Tornado", "Heavy", "2018-11-30 07:15:00", "ME"),
                                ("c", "Hail", None, "2018/11/30 07:15", None)], WEATHER)
    scored = {r.EventId: r for r in ops.score_weather_events(ev).collect()}
    assert scored["a"].EventSeverity > 0 and (scored["a"].State, str(scored["a"].FormatDate)) == ("ME", "2018-11-30")
    assert scored["b"].EventSeverity is None and scored["c"].EventSeverity is None
    assert scored["c"].FormatDate is None and scored["c"].State is None


def test_daily_severity_of_a_stormy_week(spark):
    """Two origin states over three days; words in the wrong case or unknown ones weigh nothing."""
    ev = spark.createDataFrame([
        ("v1", "Storm", "Severe", "2019-08-12 18:40:00", "VT"), ("v2", "Hail", "Moderate", "2019-08-12 19:05:00", " VT"),
        ("v3", "hail", "Severe", "2019-08-12 20:00:00", "VT"), ("v4", "Rain", "Heavy", "2019-08-13 00:00:00", "VT"),
        ("v5", "Cyclone", "Heavy", "2019-08-14 03:00:00", "VT"),
        ("g1", "Snow", "Light", "2019-08-13 04:30:00", "GU"), ("g2", "Cold", "Severe", "2019-08-14 04:30:00", "GU"),
        ("p1", "Storm", "Severe", "2019-08-12 11:00:00", "PR"), ("x1", "Storm", "Severe", "n/a", "VT")], WEATHER)
    ships = spark.createDataFrame([ship(31, "VT ", "2020-01-01"), ship(32, "GU", None), ship(33, None, "2019-08-12")], SHIP)
    got = {(r.State, str(r.FormatDate)): r.EventSeverity for r in ops.daily_state_severity(ops.score_weather_events(ev), ships).collect()}
    assert got == {("VT", "2019-08-12"): 29.0, ("VT", "2019-08-13"): 9.0, ("VT", "2019-08-14"): None,
                   ("GU", "2019-08-13"): 5.0, ("GU", "2019-08-14"): 0.0}


def test_shipments_get_the_severity_of_their_state_and_day(spark):
    severity = spark.createDataFrame([("OR", "2019-03-02", 4.5), ("OR", "2019-03-03", 1.0), ("UT", "2019-03-02", 9.0)],
                                     "State string, day string, EventSeverity double")
    severity = severity.select("State", F.to_date("day").alias("FormatDate"), "EventSeverity")
    ships = spark.createDataFrame([ship(70, "OR", "2019-03-02"), ship(71, " OR", "2019-03-03 23:59:59"), ship(72, "UT", "2019-03-04"),
                                   ship(73, None, "2019-03-02"), ship(70, "OR", "2019-03-02")], SHIP)
    got = sorted((r.load_id, r.EventSeverity) for r in ops.enrich_shipments(ships, severity).collect())
    assert got == [(70, 4.5), (70, 4.5), (71, 1.0), (72, None), (73, None)]


@pytest.mark.parametrize("data", [SMALL, ODD])
@pytest.mark.parametrize("fn,sql", [
    (shipments.shipment_delay_rates, shipments.DELAY_RATES_SQL),
    (shipments.carrier_delay_benchmark, shipments.CARRIER_BENCHMARK_SQL),
    (shipments.shipment_profile, shipments.SHIPMENT_PROFILE_SQL),
    (shipments.freight_numeric_summary, shipments.NUMERIC_SUMMARY_SQL),
    (shipments.freight_histogram, shipments.HISTOGRAM_SQL),
    (shipments.freight_box_stats, shipments.BOX_STATS_SQL),
    (shipments.delay_density, shipments.DENSITY_SQL),
    (shipments.freight_correlation, shipments.CORRELATION_SQL),
    (shipments.delay_rolling_30d, shipments.DELAY_ROLLING_SQL),
    (shipments.delay_weekday_profile, shipments.DELAY_WEEKDAY_SQL),
    (shipments.shipment_outlier_filter, shipments.OUTLIER_FILTER_SQL),
    (shipments.shipment_sample, shipments.SAMPLE_SQL),
    (shipments.shipment_split, shipments.SPLIT_SQL),
    (shipments.shipment_category_index, shipments.CATEGORY_INDEX_SQL),
])
def test_freight_queries_match_sql(spark, data, fn, sql):
    assert same_rows(fn(spark, data).collect(), duck(data).sql(sql).fetchall())


def test_sample_keeps_copies_together(spark):
    df = shipments.shipment_sample(spark, ODD, fraction=0.5)
    kept = {r.load_id for r in df.collect()}
    all_rows = shipments.shipments(spark, ODD)
    copies = all_rows.where(F.col("load_id").isin(list(kept)[:50])).groupBy("load_id").count()
    kept_counts = df.groupBy("load_id").count()
    assert same_rows(copies.collect(), kept_counts.where(F.col("load_id").isin(list(kept)[:50])).collect())
