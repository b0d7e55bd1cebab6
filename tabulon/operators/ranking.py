"""Order statistics and top-k without collecting data.

Percentiles are computed over distinct values with multiplicities; running counts come from quantile buckets
plus per-bucket offsets (no single-task window), and each value row emits the percentile ranks it covers
with integer arithmetic (no floating-point rank error, no join against a rank table).
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulon.session import broadcast_few, cut_lineage


def cumulative_counts(df: DataFrame, value_col: str, partitions: int | None = None) -> DataFrame:
    """(v, cnt, cum, n): distinct non-null values with their count, the running count up to and including each
    value in ascending order, and the total n, computed without a single-task window.

    Values are bucketed by approximate quantile boundaries (a deterministic function of the value), each bucket
    ranks its own values in parallel, and bucket totals (one row per bucket) give the offsets.
    """
    spark = df.sparkSession
    counted = (df.where(F.col(value_col).isNotNull())
               .groupBy(F.col(value_col).alias("v")).agg(F.count(F.lit(1)).alias("cnt")))
    parts = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    probs = [i / parts for i in range(1, parts)]
    bounds = counted.agg(F.percentile_approx("v", probs, 10000).alias("b")).scalar() if probs else None
    bucket = F.size(F.filter(F.col("_b"), lambda x: x < F.col("v"))) if probs else F.lit(0)
    bucketed = (counted.withColumn("_b", bounds) if probs else counted).withColumn("bucket", bucket)
    totals = bucketed.groupBy("bucket").agg(F.sum("cnt").alias("bucket_total"))
    offsets = totals.select("bucket", F.sum("bucket_total").over(Window.orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1)).alias("offset"), F.sum("bucket_total").over(Window.partitionBy()).alias("n"))
    local = Window.partitionBy("bucket").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # offsets hold one row per bucket: a broadcast of known, small size
    return (bucketed.withColumn("local_cum", F.sum("cnt").over(local))
            .join(F.broadcast(offsets), "bucket")
            .select("v", "cnt", (F.coalesce(F.col("offset"), F.lit(0)) + F.col("local_cum")).alias("cum"), "n"))


def nearest_rank_percentiles(df: DataFrame, value_col: str, percents=range(1, 101), empty_value=0) -> DataFrame:
    """Value at rank ceil(n*p/100) in ascending order among the n non-null values, for each requested p.

    Columns (p int, value). With no values every p gets ``empty_value``. p must lie in 1..100.
    """
    percents = sorted(set(int(p) for p in percents))
    if not percents or percents[0] < 1 or percents[-1] > 100:
        raise ValueError("percentiles must lie in 1..100")
    spark = df.sparkSession
    cum = cumulative_counts(df, value_col)
    # rank k(p) = ceil(n*p/100) falls in (cum - cnt, cum]  <=>  floor(100*(cum-cnt)/n) < p <= floor(100*cum/n)
    lo = F.floor(F.lit(100) * (F.col("cum") - F.col("cnt")) / F.col("n")).cast("int") + 1
    hi = F.floor(F.lit(100) * F.col("cum") / F.col("n")).cast("int")
    covered = (cum.where(lo <= hi)
               .select(F.explode(F.sequence(lo, hi)).alias("p"), "v")
               .where(F.col("p").isin(percents)))
    spine = spark.createDataFrame([(p,) for p in percents], "p int")
    return (spine.join(covered, "p", "left")
            .select("p", F.coalesce(F.col("v"), F.lit(empty_value).cast(df.schema[value_col].dataType)).alias("value")))


def counted_values(df: DataFrame, keys: list[str], value: Column | str, **sums: Column) -> DataFrame:
    """(keys, v, cnt): the distinct non-null values of each group with their numbers of rows, stored for several readers.

    Further sums over the rows of a value can be named. Rows are summed before they are shuffled, and by value, so that a
    large group is spread over all tasks.
    """
    rows = df.withColumn("v", F.col(value) if isinstance(value, str) else value).where(F.col("v").isNotNull())
    return cut_lineage(df.sparkSession, rows.groupBy(*keys, "v").agg(F.count(F.lit(1)).alias("cnt"), *[c.alias(n) for n, c in sums.items()]), "values")


def grouped_quantiles(counted: DataFrame, keys: list[str], probabilities: list[float]) -> DataFrame:
    """(keys, n, q array<double>): exact quantiles of each group's values, linearly interpolated; null keys are left out.

    ``counted`` holds (keys, v, cnt). No task sees a whole group: approximate quantiles cut it into buckets, and running counts
    within the buckets find the values at the wanted ranks.
    """
    spark = counted.sparkSession
    parts = max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    groups = cut_lineage(spark, counted.groupBy(*keys).agg(
        F.sum("cnt").alias("n"), F.percentile_approx("v", [i / parts for i in range(1, parts)], 10000).alias("cuts")), "groups")
    buckets = groups.count() * parts  # at most
    dealt = counted.join(broadcast_few(groups, buckets), keys).withColumn("bucket", F.size(F.filter("cuts", lambda cut: cut < F.col("v"))))
    earlier = Window.partitionBy(*keys).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy(*keys, "bucket").agg(F.sum("cnt").alias("size")).select(
        *keys, "bucket", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy(*keys, "bucket").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = dealt.withColumn("end", F.sum("cnt").over(within)).join(broadcast_few(offsets, buckets), [*keys, "bucket"]).withColumn(
        "end", F.col("end") + F.col("offset"))

    def at(rank: Column) -> Column:
        return F.max(F.when((rank < F.col("end")) & (rank >= F.col("end") - F.col("cnt")), F.col("v").cast("double")))

    places = [p * (F.col("n") - 1) for p in probabilities]
    found = ranked.groupBy(*keys, "n").agg(*[at(f(place)).alias(f"{f.__name__}{i}") for i, place in enumerate(places) for f in (F.floor, F.ceil)])
    return found.select(*keys, "n", F.array(*[
        F.col(f"floor{i}") + (place - F.floor(place)) * (F.col(f"ceil{i}") - F.col(f"floor{i}")) for i, place in enumerate(places)]).alias("q"))


def first_row(df: DataFrame, *order: Column) -> DataFrame:
    """The first row under an ordering (a distributed top-1: TakeOrderedAndProject)."""
    return df.orderBy(*order).limit(1)


def first_value_or(df: DataFrame, value: Column | str, *order: Column, default: str = "") -> DataFrame:
    """One row (value string): the value of the first row under ``order``, or ``default`` when there is no row.

    A null value in the first row stays null.
    """
    top = first_row(df, *order)
    value = F.col(value) if isinstance(value, str) else value
    return top.agg(F.count(F.lit(1)).alias("_rows"), F.first(value.cast("string")).alias("_v")).select(
        F.when(F.col("_rows") == 0, F.lit(default)).otherwise(F.col("_v")).alias("value"))


def ranking_quality(scores: DataFrame, key: str, label: str, score: str, share: int = 100) -> tuple[int, int, float | None, float | None]:
    """(rows, positives, area under the ROC curve, share of the positives in the first ``share``-th part) of a stored table.

    Higher scores come first, equal ones by the unique key; in the area they count half. The area is null unless both classes
    occur. Running counts over distinct values find where the first part ends, so that no task sorts all rows.
    """
    positive = F.col(label) == 1
    rows, positives = scores.agg(F.count(F.lit(1)), F.count_if(positive)).first()
    if not positives:
        return rows, positives, None, None
    ranked = scores.select(F.col(key).alias("key"), (-F.col(score)).alias("v"), positive.alias("hit"))

    def first(part: DataFrame, value: str, wanted: int) -> tuple:
        """(values that are wholly among the first ``wanted`` rows end here, rows up to there)."""
        found = cumulative_counts(part, value).where(F.col("cum") <= wanted).agg(F.max("v"), F.max("cum")).first()
        return found[0], found[1] or 0

    wanted = -(-rows // share)
    last, taken = first(ranked, "v", wanted)
    inside = F.lit(False) if last is None else F.col("v") <= last
    hits = ranked.where(inside).where("hit").count()
    if taken < wanted:  # the next score is shared by more rows than there is room for
        rest = ranked.where(~inside)
        tied = rest.where(F.col("v") == rest.agg(F.min("v")).first()[0])
        hits += tied.where((F.col("key") <= first(tied, "key", wanted - taken)[0]) & F.col("hit")).count()
    area = None
    if positives < rows:
        area = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC", numBins=0).evaluate(
            scores.withColumn(label, F.col(label).cast("double")))
    return rows, positives, area, hits / positives
