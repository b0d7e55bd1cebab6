"""Freight ETL: score weather events, sum severity per state and day, enrich shipments with it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.functions.lookup import word_weight
from tabulon.functions.numerals import day_prefix

# Weight of each weather event type word (whole-word match; any other word has no weight).
TYPE_WEIGHTS = {"Cold": 0, "Fog": 2, "Precipitation": 3, "Rain": 3, "Hail": 4, "Storm": 5, "Snow": 5}
# Weight of each severity word (whole-word match; any other word has no weight).
SEVERITY_WEIGHTS = {"Other": 0, "UNK": 0, "Light": 1, "Moderate": 1, "Heavy": 3, "Severe": 5}

SHIPMENT_COLUMNS = ["load_id", "OrgState", "DestState", "ShipmentDirection", "ServiceLevel", "Priorityid",
                    "TotalFreightCost", "MaxFreightClass", "Total_Pieces", "Total_Pallets", "Total_Weight",
                    "CarrierCode", "Has_Hazmat", "Has_LiftGate", "is_Holiday", "PickUpDay", "PickUpMonth",
                    "PickupDate", "ConRetraso"]


def event_score(type_weights: dict = TYPE_WEIGHTS, severity_weights: dict = SEVERITY_WEIGHTS) -> Column:
    """Type weight times severity weight of a weather event; null if either word is unknown."""
    return word_weight("Type", type_weights) * word_weight("Severity", severity_weights)


def score_weather_events(events: DataFrame, type_weights: dict = TYPE_WEIGHTS,
                         severity_weights: dict = SEVERITY_WEIGHTS) -> DataFrame:
    """EventSeverity = type weight * severity weight (null if either is unknown), trimmed State, start day."""
    return events.select(
        "EventId",
        F.trim("State").alias("State"),
        day_prefix("StartTime").alias("FormatDate"),
        event_score(type_weights, severity_weights).alias("EventSeverity"),
    )


def trim_states(shipments: DataFrame) -> DataFrame:
    """Origin and destination state codes without surrounding blanks (all other columns untouched)."""
    return shipments.withColumns({"OrgState": F.trim("OrgState"), "DestState": F.trim("DestState")})


def origin_states(shipments: DataFrame) -> DataFrame:
    """Distinct trimmed origin states of shipments."""
    return shipments.select(F.trim("OrgState").alias("State")).where(F.col("State").isNotNull()).distinct()


def daily_state_severity(scored: DataFrame, shipments: DataFrame) -> DataFrame:
    """Severity summed per (State, FormatDate) for states that originate a shipment.

    Events are summed first: partial sums absorb busy states, and only one row per state and day meets the join.
    """
    daily = (scored.where(F.col("State").isNotNull() & F.col("FormatDate").isNotNull())
             .groupBy("State", "FormatDate").agg(F.sum("EventSeverity").alias("EventSeverity")))
    return daily.join(origin_states(shipments), "State", "left_semi")


def enrich_shipments(shipments: DataFrame, severity: DataFrame) -> DataFrame:
    """Every shipment once, with the severity of its origin state on its pickup day (null when none).

    ``severity`` has one row per (State, FormatDate), so the left join cannot add or drop shipments.
    """
    trimmed = trim_states(shipments).withColumn("pickup_day", day_prefix("PickupDate"))
    keyed = severity.select(F.col("State").alias("_state"), F.col("FormatDate").alias("_day"), "EventSeverity")
    joined = trimmed.join(keyed, (F.col("OrgState") == F.col("_state")) & (F.col("pickup_day") == F.col("_day")),
                          "left")
    columns = [c for c in shipments.columns if c != "ConRetraso"] + ["pickup_day", "EventSeverity", "ConRetraso"]
    return joined.select(*columns)

