"""Data-quality reports over keyed hourly series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def missing_hours(df: DataFrame, keys: Sequence[str], time: str = "date") -> DataFrame:
    """Whole hours strictly between each key's first and last time that have no row.

    Only the gaps are expanded (from `lead` of the next time), so the work is
    proportional to the missing hours, not to a full hourly spine.
    """
    w = Window.partitionBy(*keys).orderBy(time)
    gaps = df.select(*keys, F.col(time).alias("_t"), F.lead(time).over(w).alias("_next")).filter(
        F.col("_next") > F.timestamp_add("HOUR", F.lit(1), F.col("_t"))
    )
    hours = F.sequence(
        F.timestamp_add("HOUR", F.lit(1), F.col("_t")),
        F.timestamp_add("HOUR", F.lit(-1), F.col("_next")),
        F.expr("INTERVAL 1 HOUR"),
    )
    return gaps.select(*keys, F.explode(hours).alias(time))


def surplus_counts(raw: DataFrame, keys: Sequence[str], time: str = "date") -> DataFrame:
    """raw_rows, distinct_keys (a NULL time is one key) and surplus rows per key.

    Two partial aggregates: per (key, time) then per key, so a hot key is
    pre-aggregated on every task rather than collected.
    """
    per_time = raw.groupBy(*keys, time).agg(F.count(F.lit(1)).alias("_n"))
    return per_time.groupBy(*keys).agg(
        F.sum("_n").alias("raw_rows"), F.count(F.lit(1)).alias("distinct_keys")
    ).withColumn("surplus_before", F.col("raw_rows") - F.col("distinct_keys"))


def step_histogram(df: DataFrame, keys: Sequence[str], time: str = "date") -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(time)
    steps = df.select(*keys, F.timestamp_diff("HOUR", F.lag(time).over(w), F.col(time)).alias("step_hours"))
    return steps.filter(F.col("step_hours").isNotNull()).groupBy(*keys, "step_hours").agg(
        F.count(F.lit(1)).alias("count")
    )


def coverage(df: DataFrame, keys: Sequence[str], time: str = "date") -> DataFrame:
    out = df.groupBy(*keys).agg(
        F.min(time).alias("first_time"), F.max(time).alias("last_time"), F.count(F.lit(1)).alias("observed")
    )
    expected = F.timestamp_diff("HOUR", F.col("first_time"), F.col("last_time")) + 1
    return out.withColumn("expected", expected).withColumn("missing", F.col("expected") - F.col("observed"))


def null_profile(df: DataFrame) -> DataFrame:
    """Null cells per column (NaN is not NULL), percent of rows and a worst-first rank.

    One aggregate pass over the table; the per-column rows are built from that
    single row, so the rank runs over one row per column only.
    """
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    entries = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"_n{i}").alias("nulls")) for i, c in enumerate(cols)])
    long = agg.select("_rows", F.inline(entries))
    pct = F.when(F.col("_rows") == 0, F.lit(0.0)).otherwise(F.round(100 * F.col("nulls") / F.col("_rows"), 2))
    rank = F.row_number().over(Window.orderBy(F.desc("nulls"), F.asc("column")))
    return long.select("column", "nulls", pct.alias("pct"), rank.alias("rank"))


def distinct_value_counts(df: DataFrame, keys: Sequence[str], variables: Sequence[str]) -> DataFrame:
    """Per key and variable, the number of distinct non-NULL values (one unpivot, then a two-level aggregate)."""
    long = df.select(*keys, F.inline(F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).alias("value")) for v in variables])))
    long = long.filter(F.col("value").isNotNull())
    per_value = long.groupBy(*keys, "variable", "value").agg(F.lit(1).alias("_one"))
    return per_value.groupBy(*keys, "variable").agg(F.count(F.lit(1)).alias("distinct_values"))
