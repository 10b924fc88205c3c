"""Forecast errors and their aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A true value at or below this magnitude has no percentage error.
APE_FLOOR = 1e-6


def error_columns(y_true: str = "y_true", y_pred: str = "y_pred") -> dict[str, Column]:
    err = F.col(y_true) - F.col(y_pred)
    abs_err = F.abs(err)
    ape = F.when(F.abs(F.col(y_true)) > APE_FLOOR, 100 * abs_err / F.abs(F.col(y_true)))
    return {"error": err, "abs_error": abs_err, "squared_error": err * err, "ape": ape}


def metric_aggs(abs_error: Column, squared_error: Column, ape: Column) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("n"),
        F.avg(abs_error).alias("mae"),
        F.sqrt(F.avg(squared_error)).alias("rmse"),
        F.avg(ape).alias("mape"),
    ]


def regression_metrics(df: DataFrame, keys: Sequence[str], y_true: str = "y_true", y_pred: str = "y_pred") -> DataFrame:
    """n, MAE, RMSE and MAPE (percent, skipping near-zero truths) per key, over finite pairs."""
    finite = df.filter(
        F.col(y_true).isNotNull() & F.col(y_pred).isNotNull() & ~F.isnan(y_true) & ~F.isnan(y_pred)
        & (F.abs(F.col(y_true)) != float("inf")) & (F.abs(F.col(y_pred)) != float("inf"))
    )
    e = error_columns(y_true, y_pred)
    return finite.groupBy(*keys).agg(*metric_aggs(e["abs_error"], e["squared_error"], e["ape"]))


def evaluate(predictions: DataFrame, actuals: DataFrame, keys: Sequence[str], clock) -> DataFrame:
    """Left, many-to-one join of predictions to actuals (`keys`, forecast_time -> y_true) with per-row errors."""
    joined = predictions.join(actuals, [*keys, "forecast_time"], "left")
    e = error_columns()
    return joined.withColumns({
        "actual_available": F.col("y_true").isNotNull(),
        **e,
        "evaluation_created_at": F.lit(clock).cast("timestamp_ntz"),
    })


def histogram(df: DataFrame, keys: Sequence[str], x: str, bins: int) -> DataFrame:
    """Equal-width bins between each key's min and max; the maximum goes to the last bin, a constant to bin 1."""
    from pyspark.sql import Window

    whole = Window.partitionBy(*keys)
    lo, hi = F.min(x).over(whole), F.max(x).over(whole)
    staged = df.filter(F.col(x).isNotNull()).select(*keys, x, lo.alias("_lo"), hi.alias("_hi"), F.avg(x).over(whole).alias("mean_error"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    raw = F.floor((F.col(x) - F.col("_lo")) / width) + 1
    b = F.when(F.col("_hi") == F.col("_lo"), 1).otherwise(F.least(raw, F.lit(bins))).cast("int")
    counted = staged.withColumn("bin", b).groupBy(*keys, "bin", "_lo", "_hi", "mean_error").agg(F.count(F.lit(1)).alias("count"))
    w = (F.col("_hi") - F.col("_lo")) / bins
    return counted.select(
        *keys, "bin",
        (F.col("_lo") + (F.col("bin") - 1) * w).alias("bin_lo"),
        F.when(F.col("bin") == bins, F.col("_hi")).otherwise(F.col("_lo") + F.col("bin") * w).alias("bin_hi"),
        "count", "mean_error",
    )
