"""Descriptive statistics of keyed series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DESCRIBE_QUANTILES = (0.01, 0.05, 0.25, 0.50, 0.75, 0.95, 0.99)
WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def describe(df: DataFrame, keys: Sequence[str], x: str) -> DataFrame:
    """count, mean, sample std, min, max and exact interpolated quantiles per key."""
    qs = F.percentile(x, list(DESCRIBE_QUANTILES))
    out = df.groupBy(*keys).agg(
        F.count(x).alias("count"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
        F.min(x).alias("min"), F.max(x).alias("max"), qs.alias("_q"),
    )
    names = [f"p{int(round(q * 100)):02d}" for q in DESCRIBE_QUANTILES]
    return out.select(*keys, "count", "mean", "std", "min", "max", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def box_stats(df: DataFrame, keys: Sequence[str], x: str, whisker: float = 1.5) -> DataFrame:
    """Quartiles, whiskers at `whisker` IQR and the outlier count per key."""
    quart = df.groupBy(*keys).agg(F.percentile(x, [0.25, 0.5, 0.75]).alias("_q")).select(
        *keys, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")
    )
    lo = F.col("q1") - whisker * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + whisker * (F.col("q3") - F.col("q1"))
    inside = (F.col(x) >= lo) & (F.col(x) <= hi)
    joined = df.select(*keys, x).join(quart, list(keys))
    return joined.groupBy(*keys, "q1", "median", "q3").agg(
        F.min(F.when(inside, F.col(x))).alias("whisker_low"),
        F.max(F.when(inside, F.col(x))).alias("whisker_high"),
        F.count_if(F.col(x).isNotNull() & ~inside).alias("outliers"),
    )


def seasonal_profile(df: DataFrame, keys: Sequence[str], time: str, x: str) -> DataFrame:
    """Mean per hour of day, weekday, weekend flag and month, in one aggregate.

    Each row is expanded to its four (dimension, bucket) pairs and aggregated
    once with a partial phase, instead of four scans.
    """
    t = F.col(time)
    dims = F.array(
        F.struct(F.lit("hour").alias("dimension"), F.hour(t).alias("bucket")),
        F.struct(F.lit("weekday").alias("dimension"), F.weekday(t).alias("bucket")),
        F.struct(F.lit("weekend").alias("dimension"), F.when(F.weekday(t) >= 5, 1).otherwise(0).alias("bucket")),
        F.struct(F.lit("month").alias("dimension"), F.month(t).alias("bucket")),
    )
    out = df.select(*keys, x, F.inline(dims)).groupBy(*keys, "dimension", "bucket").agg(
        F.count(F.lit(1)).alias("n"), F.avg(x).alias("mean")
    )
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    weekday_name = F.when(F.col("dimension") == "weekday", F.element_at(names, F.col("bucket") + 1))
    return out.select(*keys, "dimension", F.col("bucket").cast("int").alias("bucket"), weekday_name.alias("weekday_name"), "n", "mean")


def monthly_average(df: DataFrame, keys: Sequence[str], time: str, x: str) -> DataFrame:
    """Mean per calendar month labelled by month end, every month from first to last (empty ones NULL)."""
    monthly = df.groupBy(*keys, F.last_day(F.col(time)).alias("month_end")).agg(F.avg(x).alias("mean"))
    span = monthly.groupBy(*keys).agg(F.min("month_end").alias("_a"), F.max("month_end").alias("_b"))
    spine = span.select(
        *keys,
        F.explode(F.sequence(F.trunc("_a", "month"), F.trunc("_b", "month"), F.expr("INTERVAL 1 MONTH"))).alias("_m"),
    ).select(*keys, F.last_day("_m").alias("month_end"))
    return spine.join(monthly, [*keys, "month_end"], "left")

