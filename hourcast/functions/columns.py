"""Reusable column expressions.

All helpers return `Column`s built from Spark built-ins, so they stay inside
whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# Guard added to denominators of price ratios and z-scores.
EPS = 1e-6

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; NULL stays NULL (NaN would otherwise sort above all numbers)."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def is_valid_number(c: str | Column) -> Column:
    """True when the value is neither NULL nor NaN."""
    return col(c).isNotNull() & ~F.isnan(col(c))


def local_wall_clock(instant: str | Column, offset_minutes: str | Column) -> Column:
    """Instant (`timestamp`) shifted by a zone offset, as a `timestamp_ntz` wall clock.

    Computed from epoch microseconds, so the result does not depend on the
    session time zone.
    """
    micros = F.unix_micros(col(instant)) + col(offset_minutes).cast("long") * F.lit(60_000_000)
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH_NTZ))


def flag(condition: Column) -> Column:
    """1 when the condition holds, else 0; a NULL condition counts as 0."""
    return F.when(condition, 1).otherwise(0)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL (no error under ANSI mode)."""
    return F.try_divide(num, den)


def ordered(keys: list[str], order: str | Column) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(order)


def with_rolling(df: DataFrame, w: WindowSpec, columns: Sequence[str], stats: Sequence[str] = ("mean", "std", "min", "max"),
                 include_current: bool = False) -> DataFrame:
    """Add statistics of the 24 and 168 rows before each row, or ending at it; `rolling` names them.

    Only the 24-row frame is walked.  A week is seven such frames end to end, so its statistics are merged from
    theirs: the work per row does not grow with the window, and equal values still have a deviation of exactly 0.
    A statistic is NULL unless all its rows have a value.
    """
    fns = {"mean": F.avg, "std": F.stddev_samp, "min": F.min, "max": F.max}
    day = w.rowsBetween(-23, 0) if include_current else w.rowsBetween(-24, -1)
    needed = [s for s in fns if s in stats or s == "mean"]
    full = {x: F.count(x).over(day) == 24 for x in columns}
    # One structure holds the statistics of all columns, so that six lags fetch the older days of them all.
    df = df.withColumn("_days_0", F.struct(*[
        F.when(full[x], fns[s](x).over(day)).alias(f"{x}_{s}") for x in columns for s in needed]))
    df = df.withColumns({f"_days_{i}": F.lag("_days_0", 24 * i).over(w) for i in range(1, 7)})
    days = [F.col(f"_days_{i}") for i in range(7)]
    means, others = {}, {}
    for x in columns:
        mean_of = [d[f"{x}_mean"] for d in days]
        # Relative to the first day, so that equal means give exactly that mean.
        means[f"_{x}_mean_168"] = mean_of[0] + sum((m - mean_of[0] for m in mean_of[2:]), mean_of[1] - mean_of[0]) / 7
        mean = F.col(f"_{x}_mean_168")
        for s in needed:
            others[f"_{x}_{s}_24"] = days[0][f"{x}_{s}"]
            of = [d[f"{x}_{s}"] for d in days]
            if s == "std":
                squares = [23 * deviation * deviation + 24 * (m - mean) * (m - mean) for deviation, m in zip(of, mean_of)]
                others[f"_{x}_std_168"] = F.sqrt(sum(squares[1:], squares[0]) / 167)
            elif s != "mean":
                others[f"_{x}_{s}_168"] = F.when(mean.isNotNull(), (F.least if s == "min" else F.greatest)(*of))
    return df.withColumns(means).withColumns(others).drop(*[f"_days_{i}" for i in range(7)])


def rolling(x: str, stat: str, n: int) -> Column:
    """A statistic (mean, std, min, max) of n rows (24 or 168) that `with_rolling` added."""
    return F.col(f"_{x}_{stat}_{n}")


def clip(x: Column, lo: Column, hi: Column) -> Column:
    """Clip to [lo, hi]; NULL stays NULL (unlike least/greatest)."""
    return F.when(x.isNull(), None).when(x < lo, lo).when(x > hi, hi).otherwise(x)


def above_mean(x: str, w: WindowSpec, n: int) -> Column:
    """1 when the previous value exceeds the mean of the n rows before the current one, else 0.

    The value must also exceed the frame's minimum, so that equal values are
    not flagged when their mean is rounded down.
    """
    previous = F.lag(x, 1).over(w)
    return flag((previous > rolling(x, "mean", n)) & (previous > rolling(x, "min", n)))
