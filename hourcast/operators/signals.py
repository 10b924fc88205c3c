"""Risk-rated bidding signals over a forecast horizon.

Statistics span each key's whole selected horizon and use the population
standard deviation.  To get per-day statistics, add the day to `keys`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast.functions.columns import flag
from hourcast.operators.clean import keep_best

# The fixed note shown with each bidding signal.
SIGNAL_NOTES = {
    "HIGH_VALUE_HOUR": "High price at low risk: offer more than the base volume.",
    "HIGH_PRICE_BUT_RISKY": "High price but unsettled: raise the offer only a little.",
    "LOW_VALUE_HOUR": "Low price at low risk: offer less than the base volume.",
    "LOW_PRICE_VOLATILE": "Low price and unsettled: trim the offer with care.",
    "NORMAL_PRICE_RISKY": "Ordinary price at high risk: keep the base offer and watch.",
    "NORMAL_HOUR": "Ordinary hour: keep the base offer.",
}
SIGNALS = tuple(SIGNAL_NOTES)
RISK_LABELS = ("low_risk", "medium_risk", "high_risk")


def usable_forecasts(history: DataFrame) -> DataFrame:
    return history.filter(F.col("forecast_time").isNotNull() & F.col("y_pred").isNotNull())


def newest_forecasts(history: DataFrame, keys: Sequence[str] = ("series_id",)) -> DataFrame:
    """Per forecast hour the newest usable prediction across versions and run types.

    Ties on created_at go to the greatest model_version, then prediction_type
    (then run_id and value, so the choice never depends on input order).
    """
    return keep_best(usable_forecasts(history), [*keys, "forecast_time"],
                     ["created_at", "model_version", "prediction_type", "run_id", "y_pred"],
                     ["y_pred", "model_version", "prediction_type", "created_at"])


def last_days(df: DataFrame, keys: Sequence[str], time: str = "forecast_time") -> DataFrame:
    """The calendar day of each key's greatest time."""
    return df.groupBy(*keys).agg(F.to_date(F.max(time)).alias("last_day"))


def select_horizon(df: DataFrame, keys: Sequence[str], mode: str = "latest_day", start=None, end=None,
                   time: str = "forecast_time") -> DataFrame:
    """`all`; `range` (both bounds, inclusive); `latest_day`: the calendar day of each key's greatest time."""
    if mode == "all":
        return df
    if mode == "range":
        if start is None or end is None:
            raise ValueError("a range horizon needs both start and end")
        return df.filter(F.col(time).between(F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")))
    if mode == "latest_day":
        last = last_days(df, keys, time)
        earliest = last.agg(F.min("last_day")).first()[0]
        if earliest is not None:  # a plain bound, so that the scan skips older files and row groups
            df = df.filter(F.col(time) >= F.lit(earliest).cast("timestamp_ntz"))
        return df.join(last, list(keys)).filter(F.to_date(time) == F.col("last_day")).select(*df.columns)
    raise ValueError(f"unknown horizon mode: {mode}")


def regime_column(keys: Sequence[str], y: str = "y_pred", time: str = "forecast_time") -> Column:
    """low / normal / high by interpolated terciles; a rank rule when the edges are not all distinct."""
    h = Window.partitionBy(*keys)
    q = F.percentile(y, [1.0 / 3.0, 2.0 / 3.0]).over(h)
    q1, q2 = q[0], q[1]
    lo, hi = F.min(y).over(h), F.max(y).over(h)
    n = F.count(F.lit(1)).over(h)
    i = F.row_number().over(Window.partitionBy(*keys).orderBy(y, time)) - 1
    distinct_edges = (lo < q1) & (q1 < q2) & (q2 < hi)
    by_value = F.when(F.col(y) <= q1, "low").when(F.col(y) <= q2, "normal").otherwise("high")
    by_rank = F.when(3 * i <= n - 1, "low").when(3 * i <= 2 * (n - 1), "normal").otherwise("high")
    return F.when(distinct_edges, by_value).otherwise(by_rank)


def horizon_columns(keys: Sequence[str], y: str = "y_pred", time: str = "forecast_time") -> dict[str, Column]:
    """Horizon mean and population deviation, ratio to the mean, z-score, step changes and local volatility."""
    h = Window.partitionBy(*keys)
    w = Window.partitionBy(*keys).orderBy(time)
    mean, std = F.avg(y).over(h), F.stddev_pop(y).over(h)
    diff = F.coalesce(F.col(y) - F.lag(y).over(w), F.lit(0.0))
    return {
        "pred_mean_horizon": mean,
        "pred_std_horizon": std,
        "pred_vs_mean_ratio": F.when(mean != 0, F.try_divide(F.col(y), mean)),
        "pred_zscore_horizon": F.when(std == 0, F.lit(0.0)).otherwise(F.try_divide(F.col(y) - mean, std)),
        "pred_diff_1": diff,
        "pred_abs_diff_1": F.abs(diff),
        "local_volatility": F.stddev_pop(y).over(w.rowsBetween(-2, 0)),
    }


def risk_columns(keys: Sequence[str], zscore_threshold: float = 1.0, volatility_quantile: float = 0.80,
                 spike_quantile: float = 0.90) -> dict[str, Column]:
    """Flags against the horizon's quantiles of volatility and absolute change, score and label."""
    h = Window.partitionBy(*keys)
    vol_cut = F.percentile("local_volatility", volatility_quantile).over(h)
    spike_cut = F.percentile("pred_abs_diff_1", spike_quantile).over(h)
    volatile = flag(F.col("local_volatility") >= vol_cut)
    spike = flag(F.col("pred_abs_diff_1") >= spike_cut)
    extreme = flag(F.abs(F.col("pred_zscore_horizon")) >= zscore_threshold)
    return {"is_volatile": volatile, "is_spike": spike, "is_extreme_price": extreme}


def score_columns() -> dict[str, Column]:
    score = 1.5 * F.col("is_volatile") + 1.5 * F.col("is_spike") + F.col("is_extreme_price")
    return {"risk_score": score.cast("double")}


def label_columns() -> dict[str, Column]:
    s = F.col("risk_score")
    return {"risk_label": F.when(s >= 3, "high_risk").when(s >= 1.5, "medium_risk").otherwise("low_risk")}


def decision_columns() -> dict[str, Column]:
    regime, risk = F.col("price_regime"), F.col("risk_label")
    signal = (
        F.when(regime == "high", F.when(risk == "low_risk", "HIGH_VALUE_HOUR").otherwise("HIGH_PRICE_BUT_RISKY"))
        .when(regime == "low", F.when(risk == "low_risk", "LOW_VALUE_HOUR").otherwise("LOW_PRICE_VOLATILE"))
        .otherwise(F.when(risk == "high_risk", "NORMAL_PRICE_RISKY").otherwise("NORMAL_HOUR"))
    )
    return {"decision_signal": signal}


def note_column() -> Column:
    notes = F.create_map(*[x for k, v in SIGNAL_NOTES.items() for x in (F.lit(k), F.lit(v))])
    return notes[F.col("decision_signal")]


def decision_signals(horizon: DataFrame, keys: Sequence[str], time: str = "forecast_time") -> DataFrame:
    """All signal columns for a selected horizon, built in a few projections over one partitioning."""
    staged = horizon.withColumn("price_regime", regime_column(keys, time=time)).withColumns(horizon_columns(keys, time=time))
    staged = staged.withColumns(risk_columns(keys)).withColumns(score_columns()).withColumns(label_columns())
    t = F.col(time)
    staged = staged.withColumns({
        "is_high_price": flag(F.col("price_regime") == "high"),
        "is_low_price": flag(F.col("price_regime") == "low"),
        "date": F.to_date(t),
        "hour": F.hour(t),
        "day_of_week": F.weekday(t),
        "is_weekend": flag(F.weekday(t) >= 5),
    }).withColumns(decision_columns())
    return staged.withColumn("decision_note", note_column())


def signal_summary(signals: DataFrame, keys: Sequence[str]) -> DataFrame:
    counts = [F.count_if(F.col("decision_signal") == s).alias(f"n_{s.lower()}") for s in SIGNALS]
    risks = [F.count_if(F.col("risk_label") == r).alias(f"n_{r}") for r in RISK_LABELS]
    return signals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), F.min("forecast_time").alias("first_forecast_time"),
        F.max("forecast_time").alias("last_forecast_time"), F.avg("y_pred").alias("mean_pred"),
        F.min("y_pred").alias("min_pred"), F.max("y_pred").alias("max_pred"), *counts, *risks,
    )


def top_hours(signals: DataFrame, keys: Sequence[str], k: int = 5) -> DataFrame:
    """Per key the k dearest high-regime hours and the k riskiest hours."""
    cols = [*keys, "list", "rank", "forecast_time", "y_pred", "risk_score", "decision_signal"]
    high = signals.filter(F.col("price_regime") == "high").withColumn("list", F.lit("high_price")).withColumn(
        "rank", F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("y_pred"), "forecast_time")))
    risk = signals.withColumn("list", F.lit("risk")).withColumn(
        "rank", F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("risk_score"), F.desc("y_pred"), "forecast_time")))
    return high.filter(F.col("rank") <= k).select(*cols).unionByName(risk.filter(F.col("rank") <= k).select(*cols))
