"""Joins of moments with the intervals that hold them, as equi-joins on stretches of time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The shortest stretch in seconds, and how many times longer each next one is.
SHORTEST, LONGER = 3600, 4


def join_moments(moments: DataFrame, intervals: DataFrame, keys: list[str], at: str = "at", start: str = "start", end: str = "end",
                 once: str | None = None) -> DataFrame:
    """Each row of ``moments`` with every row of ``intervals`` that has the same keys and start <= at < end (whole seconds).

    An inner join: moments outside all intervals, and rows with a null time or key, are left out. Time is cut into stretches of
    several lengths. An interval is filed under the stretches it touches of the first length that isn't shorter than itself,
    which are two at most; a moment looks into the one that holds it of each length in use. So long intervals cost no more than
    short ones, and a busy key is spread over time. Intervals equal in the column ``once`` are copies and count once.
    """
    length = F.greatest(F.col(end) - F.col(start), F.lit(SHORTEST))
    filed = intervals.where(F.col(end) > F.col(start)).withColumn("_level", F.ceil(F.log(float(LONGER), length / SHORTEST) - 1e-9).cast("int"))
    levels = [row[0] for row in filed.select("_level").distinct().collect()]  # a few, for any range of times
    filed = filed.dropDuplicates([once]) if once else filed  # only now: the lengths in use don't need it
    width = (F.pow(F.lit(LONGER), "_level") * SHORTEST).cast("long")
    filed = filed.withColumn("_stretch", F.explode(F.sequence(F.floor(F.col(start) / width), F.floor((F.col(end) - 1) / width))))
    looked = moments.where(F.col(at).isNotNull()).withColumn("_level", F.explode(F.array(*map(F.lit, levels)).cast("array<int>"))).withColumn(
        "_stretch", F.floor(F.col(at) / width))
    return looked.join(filed, [*keys, "_level", "_stretch"]).where((F.col(start) <= F.col(at)) & (F.col(at) < F.col(end))).drop("_level", "_stretch")
