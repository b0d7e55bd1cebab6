"""Market baskets: dayparts, tickets as item sets, frequent itemsets, association rules, pruning and ranking.

Itemsets are mined once with MLlib's distributed FP-growth. Rules are then derived from the itemset table by
equi-joins on sorted item arrays (no second pass over baskets), and thresholds are applied with exact integer
arithmetic on counts, so results do not depend on floating-point rounding of supports.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulon.functions.numerals import INTEGER_NUMERAL
from tabulon.session import broadcast_few, cut_lineage

# Daypart labels: hour < 11, 11 <= hour <= 13, hour > 13.
MORNING, MIDDAY, AFTERNOON = "Manana", "MedioDia", "Tarde"


def hour_of(c) -> F.Column:
    """Whole number before the first ':' of a time text (blanks trimmed); null if not a number."""
    head = F.trim(F.substring_index(F.col(c) if isinstance(c, str) else c, ":", 1))
    return F.when(head.rlike(INTEGER_NUMERAL), head.try_cast("int"))


def daypart(hour) -> F.Column:
    hour = F.col(hour) if isinstance(hour, str) else hour
    return (F.when(hour < 11, MORNING).when(hour <= 13, MIDDAY).when(hour > 13, AFTERNOON)
            .otherwise(F.lit("")))


def with_dayparts(lines: DataFrame, time_col: str = "Hora") -> DataFrame:
    return lines.withColumn("hour", hour_of(time_col)).withColumn("daypart", daypart("hour"))


def build_baskets(lines: DataFrame, keys: list[str], item: str, extra_item: str | None = None) -> DataFrame:
    """One basket per key combination: distinct non-null items (plus ``extra_item`` when not ''), sorted.

    Baskets without items are left out. A basket is one ticket, so each group is ticket-sized.
    """
    agg = [F.collect_set(item).alias("_items")]
    if extra_item:
        agg.append(F.max(F.when(F.col(extra_item) != "", F.col(extra_item))).alias("_extra"))
    grouped = lines.groupBy(*keys).agg(*agg)
    items = F.col("_items")
    if extra_item:
        items = F.when(F.col("_extra").isNotNull(), F.array_union(items, F.array(F.col("_extra")))).otherwise(items)
    return grouped.select(*keys, F.array_sort(items).alias("items")).where(F.size("items") > 0)


def basket_summary(baskets: DataFrame, top: int = 5) -> DataFrame:
    """(statistic, detail, value): baskets, items, density, mean and max size, size distribution, top items."""
    sizes = baskets.select(F.size("items").alias("k"))
    item_counts = baskets.select(F.explode("items").alias("item")).groupBy("item").agg(
        F.count(F.lit(1)).alias("cnt"))
    n_items = item_counts.agg(F.count(F.lit(1))).scalar()
    overall = sizes.agg(F.count(F.lit(1)).alias("baskets"), F.sum("k").alias("occ"), F.avg("k").alias("mean_size"),
                        F.max("k").alias("max_size")).withColumn("items", n_items)
    stats = overall.select(F.explode(F.array(
        F.struct(F.lit("baskets").alias("statistic"), F.col("baskets").cast("double").alias("value")),
        F.struct(F.lit("items").alias("statistic"), F.col("items").cast("double").alias("value")),
        F.struct(F.lit("density").alias("statistic"),
                 (F.col("occ") / (F.col("baskets") * F.col("items"))).cast("double").alias("value")),
        F.struct(F.lit("mean_size").alias("statistic"), F.col("mean_size").cast("double").alias("value")),
        F.struct(F.lit("max_size").alias("statistic"), F.col("max_size").cast("double").alias("value")))).alias("s")).select(
        "s.statistic", F.lit(None).cast("string").alias("detail"), "s.value")
    by_size = sizes.groupBy("k").agg(F.count(F.lit(1)).alias("cnt")).select(
        F.concat(F.lit("size_"), F.col("k").cast("string")).alias("statistic"),
        F.lit(None).cast("string").alias("detail"), F.col("cnt").cast("double").alias("value"))
    order = [F.col("cnt").desc(), F.col("item").asc()]
    tops = item_counts.orderBy(*order).limit(top)
    top_rows = tops.select(F.concat(F.lit("top_"), F.row_number().over(Window.orderBy(*order)).cast("string"))
                           .alias("statistic"), F.col("item").alias("detail"), F.col("cnt").cast("double").alias("value"))
    return stats.unionByName(by_size).unionByName(top_rows)


def frequent_itemsets(baskets: DataFrame, min_support: float, max_items: int = 10,
                      num_partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Item sets of at most ``max_items`` items in at least ``min_support`` of baskets (exact threshold).

    Returns (itemsets(items sorted, count, support), n) where n is a one-row frame holding N.
    """
    support = Fraction(str(min_support))
    n = baskets.agg(F.count(F.lit(1)).alias("N"))
    # mine slightly below the threshold, then apply it exactly on integer counts
    fp = FPGrowth(itemsCol="items", minSupport=max(float(support) * (1 - 1e-9), 0.0), minConfidence=1.0)
    if num_partitions:
        fp = fp.setNumPartitions(num_partitions)
    model = fp.fit(baskets.select("items"))
    sets = model.freqItemsets.where(F.size("items") <= max_items)
    sets = sets.withColumn("N", n.scalar())
    sets = sets.where(F.col("freq") * F.lit(support.denominator) >= F.lit(support.numerator) * F.col("N"))
    sets = sets.select(F.array_sort("items").alias("items"), F.col("freq").alias("count"), (F.col("freq") / F.col("N")).alias("support"), "N")
    return cut_lineage(baskets.sparkSession, sets, "itemsets"), n  # else each reader would mine them again


def rules_from_itemsets(itemsets: DataFrame, min_confidence: float, max_items: int = 10,
                        allow_empty_antecedent: bool = False) -> DataFrame:
    """Single-consequent rules X -> y from an itemset table holding every subset's count.

    Each itemset S explodes into |S| candidate rules; X = S - y and {y} are looked up by equi-join on the
    sorted item array. Confidence is tested exactly: count(S) * den >= num * count(X).
    """
    conf = Fraction(str(min_confidence))
    sets = itemsets.where(F.size("items") <= max_items)
    min_size = 1 if allow_empty_antecedent else 2
    cand = sets.where(F.size("items") >= min_size).select(
        F.col("items").alias("_s"), F.col("count").alias("count"), "N",
        F.explode("items").alias("consequent"))
    cand = cand.withColumn("antecedent", F.array_remove("_s", F.col("consequent")))
    lookup = sets.select(F.col("items").alias("antecedent"), F.col("count").alias("_x_count"))
    singles = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"),
                                                      F.col("count").alias("_y_count"))
    joined = cand.join(lookup, "antecedent", "left").join(singles, "consequent", "left")
    x_count = F.when(F.size("antecedent") == 0, F.col("N")).otherwise(F.col("_x_count"))
    rules = joined.withColumn("_xc", x_count).where(F.col("_xc").isNotNull())
    rules = rules.where(F.col("count") * F.lit(conf.denominator) >= F.lit(conf.numerator) * F.col("_xc"))
    confidence = F.col("count") / F.col("_xc")
    return rules.select(
        "antecedent", "consequent", (F.col("count") / F.col("N")).alias("support"), confidence.alias("confidence"),
        (confidence / (F.col("_y_count") / F.col("N"))).alias("lift"), F.col("count").cast("bigint").alias("count"))


def association_rules(baskets: DataFrame, min_support: float, min_confidence: float,
                      max_items: int = 10) -> DataFrame:
    """Rules X -> y with X possibly empty, |X| + 1 <= max_items, exact support and confidence thresholds."""
    itemsets, _ = frequent_itemsets(baskets, min_support, max_items)
    return rules_from_itemsets(itemsets, min_confidence, max_items, allow_empty_antecedent=True)


def _subsets(items: F.Column) -> F.Column:
    """All non-empty subsets of a sorted array (at most 2^10 - 1 for rules of up to ten items)."""
    masks = F.sequence(F.lit(1), F.pow(F.lit(2), F.size(items)).cast("int") - 1)
    return F.transform(masks, lambda m: F.filter(items, lambda _x, i: (m / F.pow(F.lit(2), i)).cast("int") % 2 == 1))


def prune_redundant(rules: DataFrame) -> DataFrame:
    """Drop a rule when another rule's item set (antecedent plus consequent) is a subset of its own.

    Equal item sets count, so two rules over the same items drop each other. Each rule enumerates its own
    subsets (bounded by the item cap) and looks them up by equi-join; no pairs of rules are formed.
    """
    keyed = rules.withColumn("_set", F.array_sort(F.concat("antecedent", F.array("consequent"))))
    per_set = keyed.groupBy(F.col("_set").alias("_sub")).agg(F.count(F.lit(1)).alias("_rules"))
    subs = keyed.select("antecedent", "consequent", "_set", F.explode(_subsets(F.col("_set"))).alias("_sub"))
    hits = subs.join(per_set, "_sub").where((F.size("_sub") < F.size("_set")) | (F.col("_rules") >= 2))
    dropped = hits.select("antecedent", "consequent").distinct()
    return keyed.join(dropped, ["antecedent", "consequent"], "left_anti").drop("_set")


def applying_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Every basket with each rule (antecedent, consequent, confidence) whose whole antecedent it holds.

    A rule is looked up by the rarest item of its antecedent, so that a basket meets few rules that don't apply to it. Each rule
    must be there once. An empty antecedent is held by every basket.
    """
    spark = baskets.sparkSession
    counts = baskets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    numbered = cut_lineage(spark, rules.select("antecedent", "consequent", "confidence").withColumn("rule", F.monotonically_increasing_id()), "rules")
    rarest = numbered.select("*", F.explode_outer("antecedent").alias("item")).join(counts, "item", "left").groupBy("rule").agg(
        F.first("antecedent").alias("antecedent"), F.first("consequent").alias("consequent"), F.first("confidence").alias("confidence"),
        F.min(F.struct("n", "item"))["item"].alias("item"))
    filed = cut_lineage(spark, rarest.drop("rule").withColumn("item", F.array_compact(F.array("item"))), "filed-rules")
    offered = baskets.select("*", F.explode(F.concat(F.array(F.array().cast("array<string>")), F.transform("items", lambda i: F.array(i)))).alias("item"))
    return offered.join(broadcast_few(filed, filed.count()), "item").where(F.size(F.array_except("antecedent", "items")) == 0).drop("item")


def recommend(baskets: DataFrame, rules: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, product, confidence, rules): what each basket of (keys, items) lacks and some applying rule leads to.

    ``confidence`` is the highest of those rules and ``rules`` their number.
    """
    met = applying_rules(baskets, rules).where(~F.array_contains("items", F.col("consequent")))
    return met.groupBy(*keys, F.col("consequent").alias("product")).agg(F.max("confidence").alias("confidence"), F.count(F.lit(1)).alias("rules"))


def rank_rules(rules: DataFrame, n: int = 5) -> DataFrame:
    """Top ``n`` rules by confidence, then support, then antecedent text, then consequent; rank from 1."""
    order = [F.col("confidence").desc(), F.col("support").desc(), F.array_join("antecedent", ",").asc(),
             F.col("consequent").asc()]
    top = rules.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def write_basket_file(baskets: DataFrame, folder: str) -> None:
    """One comma-separated line per basket; replaces the folder. Items holding a comma or a line break are left out."""
    line = F.array_join(F.filter("items", lambda x: ~x.rlike("[,\r\n]")), ",")
    baskets.select(line.alias("value")).where("value != ''").write.mode("overwrite").text(folder)


def read_basket_file(spark, folder: str) -> DataFrame:
    """Baskets read back: split at ',', trimmed, empty pieces and repeats dropped, sorted. Empty baskets give no row."""
    lines = spark.read.text(folder)
    items = F.array_sort(F.array_distinct(F.filter(F.transform(F.split("value", ","), lambda x: F.trim(x)),
                                                   lambda x: x != "")))
    return lines.select(items.alias("items")).where(F.size("items") > 0)
