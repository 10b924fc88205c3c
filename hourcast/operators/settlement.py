"""Settling bids against realised prices: a backtest of the signal-driven strategy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bid multipliers on the base volume per signal; any other signal bids the base (1.00).
STRATEGY_MULTIPLIERS = {
    "HIGH_VALUE_HOUR": 1.20,
    "HIGH_PRICE_BUT_RISKY": 1.05,
    "LOW_PRICE_VOLATILE": 0.90,
    "LOW_VALUE_HOUR": 0.80,
}
DEFAULT_MULTIPLIER = 1.00


def attach_prices(signals: DataFrame, market: DataFrame, smf: DataFrame, keys: Sequence[str],
                  use_pred_as_ptf_fallback: bool = True, smf_from_ptf_multiplier: float = 1.0) -> DataFrame:
    """Realised ptf (else the prediction) and smf (else ptf times a multiplier); a remaining NULL is an error.

    `is_priced` tells whether the market has the hour.
    """
    joined = signals.join(market.select(*keys, F.col("date").alias("forecast_time"), F.col("ptf").alias("_ptf")),
                          [*keys, "forecast_time"], "left")
    joined = joined.join(smf.select(*keys, F.col("date").alias("forecast_time"), F.col("smf").alias("_smf")),
                         [*keys, "forecast_time"], "left")
    ptf = F.coalesce(F.col("_ptf"), F.col("y_pred")) if use_pred_as_ptf_fallback else F.col("_ptf")
    out = joined.withColumn("is_priced", F.col("_ptf").isNotNull()).withColumn("ptf", ptf).withColumn("smf", F.coalesce(F.col("_smf"), F.col("ptf") * smf_from_ptf_multiplier))
    guard = F.when(F.col("ptf").isNull() | F.col("smf").isNull(), F.raise_error(F.lit("settlement price missing after fallbacks")))
    return out.withColumn("ptf", F.coalesce(guard.cast("double"), F.col("ptf"))).drop("_ptf", "_smf")


def attach_generation(df: DataFrame, generation: DataFrame, keys: Sequence[str], base: Column) -> DataFrame:
    """Metered output at the hour, else the base volume."""
    g = generation.select(*keys, F.col("date").alias("forecast_time"), F.col("generation").alias("_gen"))
    return df.join(g, [*keys, "forecast_time"], "left").withColumn(
        "actual_generation_mwh", F.coalesce(F.col("_gen"), base)).drop("_gen")


def strategy_bids(df: DataFrame, base: Column, min_bid: float = 0.0, multipliers: dict | None = None) -> DataFrame:
    mult = multipliers or STRATEGY_MULTIPLIERS
    table = F.create_map(*[x for k, v in mult.items() for x in (F.lit(k), F.lit(float(v)))])
    m = F.coalesce(F.try_element_at(table, F.col("decision_signal")), F.lit(DEFAULT_MULTIPLIER))
    return df.withColumns({
        "strategy_multiplier": m,
        "baseline_bid_mwh": base.cast("double"),
        "strategy_bid_mwh": F.greatest(base * m, F.lit(float(min_bid))),
    })


def settle(df: DataFrame, prefix: str) -> DataFrame:
    """Day-ahead revenue bid * ptf plus imbalance cash flow (actual - bid) * smf, one price both ways."""
    bid = F.col(f"{prefix}_bid_mwh")
    imb = F.col("actual_generation_mwh") - bid
    return df.withColumns({
        f"{prefix}_imbalance_mwh": imb,
        f"{prefix}_dayahead_revenue": bid * F.col("ptf"),
        f"{prefix}_imbalance_cashflow": imb * F.col("smf"),
    }).withColumns({
        f"{prefix}_total_revenue": F.col(f"{prefix}_dayahead_revenue") + F.col(f"{prefix}_imbalance_cashflow"),
        f"{prefix}_abs_imbalance_mwh": F.abs(F.col(f"{prefix}_imbalance_mwh")),
    })


def compare(df: DataFrame) -> DataFrame:
    parts = ("dayahead_revenue", "imbalance_cashflow", "total_revenue", "abs_imbalance_mwh")
    return df.withColumns({f"delta_{p}": F.col(f"strategy_{p}") - F.col(f"baseline_{p}") for p in parts})


def backtest_summary(settled: DataFrame, keys: Sequence[str]) -> DataFrame:
    out = settled.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), F.min("forecast_time").alias("first_forecast_time"),
        F.max("forecast_time").alias("last_forecast_time"),
        F.sum("baseline_total_revenue").alias("baseline_revenue"), F.sum("strategy_total_revenue").alias("strategy_revenue"),
        F.sum("baseline_abs_imbalance_mwh").alias("baseline_abs_imbalance"),
        F.sum("strategy_abs_imbalance_mwh").alias("strategy_abs_imbalance"),
    )
    gain = F.col("strategy_revenue") - F.col("baseline_revenue")
    return out.select(
        *keys, "rows", "first_forecast_time", "last_forecast_time", "baseline_revenue", "strategy_revenue",
        gain.alias("gain"),
        F.when(F.col("baseline_revenue") != 0, F.try_divide(100 * gain, F.col("baseline_revenue"))).alias("gain_pct"),
        "baseline_abs_imbalance", "strategy_abs_imbalance",
        (F.col("baseline_abs_imbalance") - F.col("strategy_abs_imbalance")).alias("imbalance_reduction"),
    )


def best_worst(settled: DataFrame, keys: Sequence[str], k: int = 5) -> DataFrame:
    cols = [*keys, "list", "rank", "forecast_time", "delta_total_revenue", "decision_signal"]
    best = settled.withColumn("list", F.lit("best")).withColumn(
        "rank", F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("delta_total_revenue"), "forecast_time")))
    worst = settled.withColumn("list", F.lit("worst")).withColumn(
        "rank", F.row_number().over(Window.partitionBy(*keys).orderBy(F.asc("delta_total_revenue"), "forecast_time")))
    return best.filter(F.col("rank") <= k).select(*cols).unionByName(worst.filter(F.col("rank") <= k).select(*cols))
