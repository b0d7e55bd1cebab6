"""Cafeteria basket analysis over ``cafeteria_lines``: dayparts, tickets, itemsets, rules and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.operators import baskets as ops
from tabulon.operators.profiling import value_counts
from tabulon.session import cut_lineage, work_path
from tabulon.sources.tables import read_table

TICKET = ["Local", "Fecha", "Hora"]
ITEMSET_SUPPORT = 0.005
RULE_SUPPORT = 0.001
RULE_CONFIDENCE = 0.85
ITEMSET_RULE_CONFIDENCE = 0.75
CONSEQUENT_CONFIDENCE = 0.7
ANTECEDENT_CONFIDENCE = 0.1
MAX_ITEMS = 10
# Items whose rules are reported separately: the three dayparts and coffee.
TARGETS = ["Manana", "MedioDia", "Tarde", "Cafe"]
ALLOWED_ANTECEDENT_ITEMS = ["Cafe", "Manana", "MedioDia", "Tarde"]


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cafeteria_lines").select("Id", "Local", "Fecha", "Hora", "Producto")


def line_dayparts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour and daypart (Manana, MedioDia, Tarde, or '' when the time is unreadable) of every line."""
    return ops.with_dayparts(lines(spark, data_dir)).select("Id", "hour", "daypart")


def product_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per product text, most frequent first."""
    return value_counts(lines(spark, data_dir), "Producto", "product", "lines")


def baskets_of(lines_df: DataFrame) -> DataFrame:
    return ops.build_baskets(ops.with_dayparts(lines_df), TICKET, "Producto", extra_item="daypart")


def cafeteria_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One basket per store, date and time: distinct products plus the daypart, sorted."""
    return baskets_of(lines(spark, data_dir))


def basket_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, density, sizes and most frequent items of the basket collection."""
    return ops.basket_summary(cafeteria_baskets(spark, data_dir))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item sets in at least 0.5% of baskets, up to ten items."""
    sets, _ = ops.frequent_itemsets(cafeteria_baskets(spark, data_dir), ITEMSET_SUPPORT, MAX_ITEMS)
    return sets.select("items", "count", "support")


def _rules(baskets: DataFrame, min_confidence: float) -> DataFrame:
    return ops.association_rules(baskets, RULE_SUPPORT, min_confidence, MAX_ITEMS)


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules with support >= 0.1% and confidence >= 0.85, up to ten items, possibly with an empty left side."""
    return _rules(cafeteria_baskets(spark, data_dir), RULE_CONFIDENCE)


def rules_from_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules of confidence >= 0.75 derived from the frequent itemsets without another pass over baskets."""
    sets, _ = ops.frequent_itemsets(cafeteria_baskets(spark, data_dir), ITEMSET_SUPPORT, MAX_ITEMS)
    return ops.rules_from_itemsets(sets, ITEMSET_RULE_CONFIDENCE, MAX_ITEMS).select(
        "antecedent", "consequent", "support", "confidence", "lift")


def pruned_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Association rules without redundant ones."""
    return ops.prune_redundant(association_rules(spark, data_dir))


def top_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five strongest rules by confidence."""
    return ops.rank_rules(association_rules(spark, data_dir), 5).select(
        "rank", "antecedent", "consequent", "support", "confidence", "lift")


def rules_for_consequent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules predicting each target (dayparts and coffee) at confidence >= 0.7: mined once, then filtered."""
    rules = _rules(cafeteria_baskets(spark, data_dir), CONSEQUENT_CONFIDENCE)
    return rules.where(F.col("consequent").isin(TARGETS)).select(
        F.col("consequent").alias("target"), "antecedent", "support", "confidence", "lift")


def rules_for_antecedent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules at confidence >= 0.1 whose non-empty left side uses only dayparts and coffee."""
    rules = _rules(cafeteria_baskets(spark, data_dir), ANTECEDENT_CONFIDENCE)
    allowed = F.array(*[F.lit(x) for x in ALLOWED_ANTECEDENT_ITEMS])
    return rules.where((F.size("antecedent") > 0) & (F.size(F.array_except("antecedent", allowed)) == 0)).select(
        "antecedent", "consequent", "support", "confidence", "lift")


def basket_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products to recommend for every ticket, by the association rules; dayparts are no products."""
    baskets = cut_lineage(spark, cafeteria_baskets(spark, data_dir), "cafeteria_baskets")
    rules = _rules(baskets, RULE_CONFIDENCE).where(~F.col("consequent").isin(ops.MORNING, ops.MIDDAY, ops.AFTERNOON))
    return ops.recommend(baskets, rules, TICKET)


def basket_rule_backtest(spark: SparkSession, data_dir: str, early_share: float = 0.8) -> DataFrame:
    """Rules mined on the earlier days of business, and how often they hold on the later ones.

    Columns (antecedent, consequent, confidence, late_baskets, late_hits, late_confidence).
    """
    baskets = cut_lineage(spark, cafeteria_baskets(spark, data_dir), "cafeteria_baskets")
    days = baskets.agg(F.sort_array(F.collect_set("Fecha"))).first()[0]  # a calendar's worth
    count = int(early_share * len(days))
    early = F.col("Fecha") <= days[count - 1] if count else F.lit(False)
    rules = cut_lineage(spark, _rules(baskets.where(early), RULE_CONFIDENCE).select("antecedent", "consequent", "confidence"), "early-rules")
    held = ops.applying_rules(baskets.where(~early).select("items"), rules).groupBy("antecedent", "consequent").agg(
        F.count(F.lit(1)).alias("late_baskets"), F.count_if(F.array_contains("items", F.col("consequent"))).alias("late_hits"))
    return rules.join(held, ["antecedent", "consequent"], "left").fillna(0, ["late_baskets", "late_hits"]).withColumn(
        "late_confidence", F.try_divide("late_hits", "late_baskets"))


def basket_file_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write baskets as comma-separated lines, then read them back as baskets."""
    folder = work_path(spark, "files", "baskets")
    ops.write_basket_file(cafeteria_baskets(spark, data_dir), folder)
    return ops.read_basket_file(spark, folder)


def run_rule_mining(spark: SparkSession, lines_df: DataFrame, out_dir: str) -> DataFrame:
    """Whole basket job: baskets are built once and stored; every report and rule variant reads them.

    Writes the basket file, the basket summary, frequent itemsets, top rules and a null-count check of the
    lines below ``out_dir``; returns the non-redundant rules ordered by confidence then support.
    """
    null_check = lines_df.select([F.count_if(F.col(c).isNull()).alias(c) for c in lines_df.columns])
    null_check.write.mode("overwrite").parquet(f"{out_dir}/line_nulls")
    baskets = cut_lineage(spark, baskets_of(lines_df), "cafeteria_baskets")
    ops.write_basket_file(baskets, f"{out_dir}/basket_file")
    ops.basket_summary(baskets).write.mode("overwrite").parquet(f"{out_dir}/basket_summary")
    sets, _ = ops.frequent_itemsets(baskets, ITEMSET_SUPPORT, MAX_ITEMS)
    sets.select("items", "count", "support").write.mode("overwrite").parquet(f"{out_dir}/frequent_itemsets")
    rules = cut_lineage(spark, _rules(baskets, RULE_CONFIDENCE), "cafeteria_rules")
    ops.rank_rules(rules, 5).write.mode("overwrite").parquet(f"{out_dir}/top_rules")
    return ops.prune_redundant(rules).orderBy(F.col("confidence").desc(), F.col("support").desc())


def cafeteria_rule_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole basket job over the stored lines; reports go to the shared working folder."""
    return run_rule_mining(spark, lines(spark, data_dir), work_path(spark, "reports", "cafeteria"))


# ---- DuckDB statements used as independent checks ----

_HOUR_SQL = ("CASE WHEN regexp_full_match(trim(split_part(Hora, ':', 1)), '[+-]?[0-9]+') "
             "THEN TRY_CAST(trim(split_part(Hora, ':', 1)) AS INTEGER) END")

LINE_DAYPARTS_SQL = f"""
SELECT Id, hour, CASE WHEN hour < 11 THEN 'Manana' WHEN hour <= 13 THEN 'MedioDia' WHEN hour > 13 THEN 'Tarde'
                      ELSE '' END AS daypart
FROM (SELECT Id, {_HOUR_SQL} AS hour FROM cafeteria_lines) t
"""

VALUE_COUNTS_SQL = "SELECT Producto AS product, COUNT(*) AS lines FROM cafeteria_lines GROUP BY Producto"

BASKETS_SQL = f"""
WITH l AS (
  SELECT Local, Fecha, Hora, Producto,
         CASE WHEN hour < 11 THEN 'Manana' WHEN hour <= 13 THEN 'MedioDia' WHEN hour > 13 THEN 'Tarde' END AS dp
  FROM (SELECT *, {_HOUR_SQL} AS hour FROM cafeteria_lines) t
), u AS (
  SELECT Local, Fecha, Hora, Producto AS item FROM l WHERE Producto IS NOT NULL
  UNION SELECT Local, Fecha, Hora, dp FROM l WHERE dp IS NOT NULL
)
SELECT Local, Fecha, Hora, list_sort(list(DISTINCT item)) AS items FROM u GROUP BY Local, Fecha, Hora
"""

BASKET_FILE_SQL = f"""
SELECT list_sort(list_distinct(list_filter(list_transform(list_filter(items, lambda x: NOT contains(x, ',')),
                                                          lambda x: trim(x)), lambda x: x <> ''))) AS items
FROM ({BASKETS_SQL}) b
"""
