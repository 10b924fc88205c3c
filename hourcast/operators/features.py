"""Time-series features over clean hourly series.

Offsets count rows, not hours: `x[t-k]` is the value k rows earlier in the same
key, so a gap makes a lag reach further back.  Rolling statistics exclude the
current row, use the sample standard deviation and are NULL unless all n values
are present; `with_rolling` must have added them before the features that use them.
All features of one key share a single window specification, so they need one
shuffle and one sort per key.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hourcast.functions.columns import EPS, above_mean, flag, rolling

PRICE_LAGS = (1, 3, 24, 48, 72, 168, 336)
ROLLING_WINDOWS = (24, 168)
SERIES_LAGS = (1, 24, 48, 72, 168)
WEATHER_LAGS = (1, 24, 168)
FORECAST_HORIZON = 24


def series_window(keys: Sequence[str], time: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(time)


def by_key(df: DataFrame, keys: Sequence[str], per_core: int = 4) -> DataFrame:
    """Rows dealt out by key, for work that is long for its few bytes: each key should find a free core."""
    return df.repartition(per_core * df.sparkSession.sparkContext.defaultParallelism, *keys)


def calendar_columns(time: str = "date") -> dict[str, Column]:
    """hour, day_of_week (Monday 0), is_weekend (days 5, 6) and their cyclic encodings."""
    t = F.col(time)
    hour = F.hour(t)
    dow = F.weekday(t)
    return {
        "hour": hour,
        "day_of_week": dow,
        "is_weekend": flag(dow >= 5),
        "hour_sin": F.sin(2 * math.pi * hour / 24),
        "hour_cos": F.cos(2 * math.pi * hour / 24),
        "dow_sin": F.sin(2 * math.pi * dow / 7),
        "dow_cos": F.cos(2 * math.pi * dow / 7),
    }


def calendar_features(df: DataFrame, time: str = "date") -> DataFrame:
    return df.withColumns(calendar_columns(time))


def lag_columns(x: str, w: WindowSpec, lags: Sequence[int], prefix: str = "") -> dict[str, Column]:
    return {f"{prefix}lag_{k}": F.lag(x, k).over(w) for k in lags}


def rolling_columns(x: str, windows: Sequence[int], prefix: str = "",
                    stats: Sequence[str] = ("mean", "std", "min", "max")) -> dict[str, Column]:
    return {f"{prefix}rolling_{s}_{n}": rolling(x, s, n) for n in windows for s in stats}


def diff_columns(x: str, w: WindowSpec, steps: Sequence[int], prefix: str = "", shift: int = 1) -> dict[str, Column]:
    """diff_k = x[t-shift] - x[t-shift-k]."""
    return {f"{prefix}diff_{k}": F.lag(x, shift).over(w) - F.lag(x, shift + k).over(w) for k in steps}


def ratio_columns(x: str, w: WindowSpec, steps: Sequence[int], prefix: str = "", name: str = "ratio") -> dict[str, Column]:
    """ratio_k = x[t-1] / (x[t-1-k] + eps)."""
    return {f"{prefix}{name}_{k}": F.try_divide(F.lag(x, 1).over(w), F.lag(x, 1 + k).over(w) + EPS) for k in steps}


def regime_columns(x: str, w: WindowSpec, windows: Sequence[int] = ROLLING_WINDOWS, prefix: str = "ptf_") -> dict[str, Column]:
    """Ratios of the previous value to older ones, above-mean flags and a 24-row z-score."""
    p1 = F.lag(x, 1).over(w)
    out = ratio_columns(x, w, windows, prefix, "ratio")
    for n in windows:
        out[f"{prefix}above_mean_{n}"] = above_mean(x, w, n)
    if 24 in windows:
        m24, s24 = rolling(x, "mean", 24), rolling(x, "std", 24)
        out[f"{prefix}zscore_24"] = F.try_divide(p1 - m24, s24 + EPS)
    return out


def jump_columns(x: str, w: WindowSpec, windows: Sequence[int], factor: float, prefix: str = "", name: str = "jump") -> dict[str, Column]:
    """1 when abs(x[t-1] - x[t-2]) exceeds factor times the trailing sample deviation."""
    p1, p2 = F.lag(x, 1).over(w), F.lag(x, 2).over(w)
    return {
        f"{prefix}{name}_{n}": flag(F.abs(p1 - p2) > factor * rolling(x, "std", n)) for n in windows
    }


def spike_columns(x: str, w: WindowSpec, q_low: Column, q_high: Column, windows: Sequence[int] = ROLLING_WINDOWS) -> dict[str, Column]:
    p1 = F.lag(x, 1).over(w)
    out = {"spike_high": flag(p1 > q_high), "spike_low": flag(p1 < q_low)}
    out.update(jump_columns(x, w, windows, 3.0, "spike_", "jump"))
    return out


def split_columns(w: WindowSpec, whole: WindowSpec, ratios: tuple[float, float, float] = (0.70, 0.15, 0.15)) -> dict[str, Column]:
    """Row position, series length and train/validation/test label in time order.

    The first floor(r_train * n) rows are train, the next floor(r_val * n)
    validation, the rest test (ratios multiplied in double precision).
    """
    train_r, val_r, test_r = ratios
    if abs(train_r + val_r + test_r - 1.0) > 1e-9:
        raise ValueError("split ratios must sum to 1")
    n = F.count(F.lit(1)).over(whole)
    pos = F.row_number().over(w)
    n_train = F.floor(n.cast("double") * F.lit(float(train_r)))
    n_val = F.floor(n.cast("double") * F.lit(float(val_r)))
    label = F.when(pos <= n_train, "train").when(pos <= n_train + n_val, "validation").otherwise("test")
    return {"_pos": pos, "_n": n, "_n_train": n_train, "_n_val": n_val, "split": label}


def with_split(df: DataFrame, keys: Sequence[str], time: str, ratios=(0.70, 0.15, 0.15), drop_empty: bool = True) -> DataFrame:
    """Label rows train/validation/test per key; keys where a part would be empty are dropped."""
    w = series_window(keys, time)
    whole = Window.partitionBy(*keys)
    out = df.withColumns(split_columns(w, whole, ratios))
    if drop_empty:
        n_test = F.col("_n") - F.col("_n_train") - F.col("_n_val")
        out = out.filter((F.col("_n_train") > 0) & (F.col("_n_val") > 0) & (n_test > 0))
    return out


def recency_weight(age_days: Column, half_life_years: float = 2.5, min_weight: float = 0.20, max_weight: float = 1.0) -> Column:
    """exp(-ln2 * age / (365.25 * half_life)) clipped to [min_weight, max_weight]."""
    raw = F.exp(-math.log(2.0) * age_days / (365.25 * half_life_years))
    return F.least(F.greatest(raw, F.lit(min_weight)), F.lit(max_weight))


def quantile_bounds(df: DataFrame, keys: Sequence[str], x: str, low: float = 0.01, high: float = 0.99,
                    approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """Per-key clip bounds q_low, q_high: exact interpolated percentiles, or a bounded-error sketch."""
    if approximate:
        qs = F.percentile_approx(x, [low, high], accuracy)
    else:
        qs = F.percentile(x, [low, high])
    return df.groupBy(*keys).agg(qs.alias("_q")).select(
        *keys, F.col("_q")[0].alias("q_low"), F.col("_q")[1].alias("q_high")
    )
