"""Bidding signals from the newest forecasts, and their settlement backtest.

The horizon of each series is the calendar day of its greatest forecast hour,
built from the newest stored prediction per hour.  Signals feed the backtest,
which settles a base bid and a signal-scaled bid against realised prices and
metered generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.operators import settlement as st
from hourcast.operators import signals as sg
from hourcast.plans.feeds import (
    CLEAN_GENERATION_CTE,
    CLEAN_PRICE_CTE,
    CLEAN_SMF_CTE,
    clean_generation,
    clean_price,
    clean_smf,
)
from hourcast.sources import store
from hourcast.sources.registry import new_folder
from hourcast.sources.tables import read_table

KEYS = ["series_id"]

SIGNAL_COLUMNS = ["series_id", "forecast_time", "date", "hour", "day_of_week", "is_weekend", "y_pred", "prediction_type",
                  "model_version", "price_regime", "pred_mean_horizon", "pred_std_horizon", "pred_vs_mean_ratio",
                  "pred_zscore_horizon", "pred_diff_1", "pred_abs_diff_1", "local_volatility", "is_high_price",
                  "is_low_price", "is_volatile", "is_spike", "is_extreme_price", "risk_score", "risk_label",
                  "decision_signal", "decision_note"]

SETTLEMENT_COLUMNS = ["series_id", "forecast_time", "decision_signal", "risk_label", "y_pred", "ptf", "smf",
                      "strategy_multiplier", "actual_generation_mwh", "baseline_bid_mwh", "strategy_bid_mwh",
                      "baseline_imbalance_mwh", "strategy_imbalance_mwh", "baseline_dayahead_revenue",
                      "strategy_dayahead_revenue", "delta_dayahead_revenue", "baseline_imbalance_cashflow",
                      "strategy_imbalance_cashflow", "delta_imbalance_cashflow", "baseline_total_revenue",
                      "strategy_total_revenue", "delta_total_revenue", "baseline_abs_imbalance_mwh",
                      "strategy_abs_imbalance_mwh", "delta_abs_imbalance_mwh"]


def horizon(spark: SparkSession, data_dir: str, mode: str = "latest_day", start=None, end=None,
            history: DataFrame | None = None) -> DataFrame:
    stored = read_table(spark, data_dir, "prediction_history") if history is None else history
    # The horizon is chosen first, so that only its rows are deduplicated.
    chosen = sg.select_horizon(sg.usable_forecasts(stored), KEYS, mode, start, end)
    # One shuffle by series for every signal window.
    return sg.newest_forecasts(chosen, KEYS).repartition(*KEYS)


def horizon_span(spark: SparkSession, data_dir: str, history: DataFrame | None = None) -> tuple | None:
    """First and last day of all series' horizons; None without forecasts."""
    stored = read_table(spark, data_dir, "prediction_history") if history is None else history
    days = sg.last_days(sg.usable_forecasts(stored), KEYS).agg(F.min("last_day"), F.max("last_day")).first()
    return None if days[0] is None else tuple(days)


def signals(spark: SparkSession, data_dir: str, mode: str = "latest_day", start=None, end=None,
            history: DataFrame | None = None) -> DataFrame:
    return sg.decision_signals(horizon(spark, data_dir, mode, start, end, history), KEYS).select(*SIGNAL_COLUMNS)


def decision_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals(spark, data_dir)


def price_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    h = horizon(spark, data_dir)
    return h.select("series_id", "forecast_time", "y_pred", sg.regime_column(KEYS).alias("price_regime"))


def risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    h = horizon(spark, data_dir).withColumns(sg.horizon_columns(KEYS))
    scored = h.withColumns(sg.risk_columns(KEYS)).withColumns(sg.score_columns()).withColumns(sg.label_columns())
    return scored.select("series_id", "forecast_time", "pred_abs_diff_1", "local_volatility", "is_volatile", "is_spike",
                         "is_extreme_price", "risk_score", "risk_label")


def signal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sg.signal_summary(signals(spark, data_dir), KEYS)


def top_signal_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return sg.top_hours(signals(spark, data_dir), KEYS)


def settle_signals(spark: SparkSession, data_dir: str, sig: DataFrame, span: tuple | None, min_bid: float = 0.0,
                   prices: DataFrame | None = None) -> DataFrame:
    """Signal hours with the base bid and the signal's bid settled; only the days of `span` of the feeds are cleaned."""
    base = read_table(spark, data_dir, "market_series").select("series_id", F.col("base_mwh").alias("_base"))
    smf = clean_smf(spark, data_dir, span=span)
    market = (clean_price(spark, data_dir, span=span) if prices is None else prices).join(smf, ["series_id", "date"])
    priced = st.attach_prices(sig.join(base, KEYS), market, smf, KEYS)
    gen = st.attach_generation(priced, clean_generation(spark, data_dir, span=span), KEYS, F.col("_base"))
    bids = st.strategy_bids(gen, F.col("_base"), min_bid)
    return st.compare(st.settle(st.settle(bids, "baseline"), "strategy"))


def settlement(spark: SparkSession, data_dir: str, min_bid: float = 0.0, history: DataFrame | None = None,
               prices: DataFrame | None = None) -> DataFrame:
    """Settled hours of the latest signals; `prices` are clean prices to settle against, by default the stored feed's."""
    sig, span = signals(spark, data_dir, history=history), horizon_span(spark, data_dir, history)
    return settle_signals(spark, data_dir, sig, span, min_bid, prices).select(*SETTLEMENT_COLUMNS)


def replay_bidding(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """What following the signals would have earned on each day of the forecast history.

    Every day is a horizon of its own.  The signals and settled hours of all days go to `{folder}/signals` and
    `{folder}/settled`, by default in a new folder.  Returns a row per series and day.
    """
    folder = folder or new_folder(spark, "replay")
    newest = sg.newest_forecasts(read_table(spark, data_dir, "prediction_history"), KEYS)
    by_day = [*KEYS, "day"]
    sig = sg.decision_signals(newest.withColumn("day", F.to_date("forecast_time")).repartition(*KEYS), by_day)
    store.replace_table(sig.select("day", *SIGNAL_COLUMNS), f"{folder}/signals")
    sig = store.read_table_parts(spark, f"{folder}/signals")
    store.replace_table(settle_signals(spark, data_dir, sig, None).select("day", "is_priced", *SETTLEMENT_COLUMNS), f"{folder}/settled")
    return store.read_table_parts(spark, f"{folder}/settled").groupBy(*by_day).agg(
        F.count("*").alias("hours"), F.count_if("is_priced").alias("priced_hours"),
        F.sum("baseline_total_revenue").alias("baseline_revenue"), F.sum("strategy_total_revenue").alias("strategy_revenue"),
        F.round(F.sum("delta_total_revenue"), 6).alias("gain"), F.sum("baseline_abs_imbalance_mwh").alias("baseline_abs_imbalance"),
        F.sum("strategy_abs_imbalance_mwh").alias("strategy_abs_imbalance"))


def settlement_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return settlement(spark, data_dir)


def backtest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.backtest_summary(settlement(spark, data_dir), KEYS)


def best_worst_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.best_worst(settlement(spark, data_dir), KEYS)


# ---------------------------------------------------------------- SQL of the results

HORIZON_CTE = """
newest AS (
  SELECT series_id, forecast_time, y_pred, model_version, prediction_type, created_at FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, forecast_time
               ORDER BY created_at DESC NULLS LAST, model_version DESC NULLS LAST, prediction_type DESC NULLS LAST,
                        run_id DESC NULLS LAST, y_pred DESC NULLS LAST) AS rn
    FROM prediction_history WHERE forecast_time IS NOT NULL AND y_pred IS NOT NULL
  ) WHERE rn = 1
),
horizon AS (
  SELECT * FROM (SELECT *, CAST(max(forecast_time) OVER (PARTITION BY series_id) AS DATE) AS last_day FROM newest)
  WHERE CAST(forecast_time AS DATE) = last_day
),
regime AS (
  SELECT *,
         CASE WHEN lo < q1 AND q1 < q2 AND q2 < hi THEN
                CASE WHEN y_pred <= q1 THEN 'low' WHEN y_pred <= q2 THEN 'normal' ELSE 'high' END
              ELSE CASE WHEN 3 * i <= n - 1 THEN 'low' WHEN 3 * i <= 2 * (n - 1) THEN 'normal' ELSE 'high' END
         END AS price_regime
  FROM (
    SELECT h.*, quantile_cont(y_pred, 1.0 / 3.0) OVER (PARTITION BY series_id) AS q1,
           quantile_cont(y_pred, 2.0 / 3.0) OVER (PARTITION BY series_id) AS q2,
           min(y_pred) OVER (PARTITION BY series_id) AS lo, max(y_pred) OVER (PARTITION BY series_id) AS hi,
           count(*) OVER (PARTITION BY series_id) AS n,
           row_number() OVER (PARTITION BY series_id ORDER BY y_pred, forecast_time) - 1 AS i
    FROM horizon h
  )
),
stats AS (
  SELECT *,
         avg(y_pred) OVER (PARTITION BY series_id) AS pred_mean_horizon,
         stddev_pop(y_pred) OVER (PARTITION BY series_id) AS pred_std_horizon,
         coalesce(y_pred - lag(y_pred) OVER (PARTITION BY series_id ORDER BY forecast_time), 0.0) AS pred_diff_1,
         stddev_pop(y_pred) OVER (PARTITION BY series_id ORDER BY forecast_time
                                  ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS local_volatility
  FROM regime
),
stats2 AS (
  SELECT *, abs(pred_diff_1) AS pred_abs_diff_1,
         CASE WHEN pred_mean_horizon <> 0 THEN y_pred / pred_mean_horizon END AS pred_vs_mean_ratio,
         CASE WHEN pred_std_horizon = 0 THEN 0.0 ELSE (y_pred - pred_mean_horizon) / pred_std_horizon END AS pred_zscore_horizon
  FROM stats
),
flags AS (
  SELECT *,
         CASE WHEN local_volatility >= quantile_cont(local_volatility, 0.8) OVER (PARTITION BY series_id) THEN 1 ELSE 0 END AS is_volatile,
         CASE WHEN pred_abs_diff_1 >= quantile_cont(pred_abs_diff_1, 0.9) OVER (PARTITION BY series_id) THEN 1 ELSE 0 END AS is_spike,
         CASE WHEN abs(pred_zscore_horizon) >= 1 THEN 1 ELSE 0 END AS is_extreme_price
  FROM stats2
),
scored AS (
  SELECT *, CAST(1.5 * is_volatile + 1.5 * is_spike + is_extreme_price AS DOUBLE) AS risk_score FROM flags
),
labelled AS (
  SELECT *, CASE WHEN risk_score >= 3 THEN 'high_risk' WHEN risk_score >= 1.5 THEN 'medium_risk' ELSE 'low_risk' END AS risk_label
  FROM scored
),
signals AS (
  SELECT series_id, forecast_time, CAST(forecast_time AS DATE) AS date, CAST(hour(forecast_time) AS INT) AS hour,
         CAST(isodow(forecast_time) - 1 AS INT) AS day_of_week,
         CASE WHEN isodow(forecast_time) >= 6 THEN 1 ELSE 0 END AS is_weekend,
         y_pred, prediction_type, model_version, price_regime, pred_mean_horizon, pred_std_horizon,
         pred_vs_mean_ratio, pred_zscore_horizon, pred_diff_1, pred_abs_diff_1, local_volatility,
         CASE WHEN price_regime = 'high' THEN 1 ELSE 0 END AS is_high_price,
         CASE WHEN price_regime = 'low' THEN 1 ELSE 0 END AS is_low_price,
         is_volatile, is_spike, is_extreme_price, risk_score, risk_label,
         CASE WHEN price_regime = 'high' THEN CASE WHEN risk_label = 'low_risk' THEN 'HIGH_VALUE_HOUR' ELSE 'HIGH_PRICE_BUT_RISKY' END
              WHEN price_regime = 'low' THEN CASE WHEN risk_label = 'low_risk' THEN 'LOW_VALUE_HOUR' ELSE 'LOW_PRICE_VOLATILE' END
              ELSE CASE WHEN risk_label = 'high_risk' THEN 'NORMAL_PRICE_RISKY' ELSE 'NORMAL_HOUR' END END AS decision_signal
  FROM labelled
)"""

_NOTES_SQL = "CASE decision_signal " + " ".join(
    f"WHEN '{k}' THEN '{v}'" for k, v in sg.SIGNAL_NOTES.items()) + " END"

DECISION_SIGNALS_SQL = "WITH" + HORIZON_CTE + f"\nSELECT *, {_NOTES_SQL} AS decision_note FROM signals"

PRICE_REGIME_SQL = "WITH" + HORIZON_CTE + "\nSELECT series_id, forecast_time, y_pred, price_regime FROM regime"

RISK_FLAGS_SQL = "WITH" + HORIZON_CTE + """
SELECT series_id, forecast_time, pred_abs_diff_1, local_volatility, is_volatile, is_spike, is_extreme_price,
       risk_score, risk_label FROM labelled"""

SIGNAL_SUMMARY_SQL = "WITH" + HORIZON_CTE + """
SELECT series_id, count(*) AS rows, min(forecast_time) AS first_forecast_time, max(forecast_time) AS last_forecast_time,
       avg(y_pred) AS mean_pred, min(y_pred) AS min_pred, max(y_pred) AS max_pred,
""" + ",\n".join(f"       count(*) FILTER (WHERE decision_signal = '{s}') AS n_{s.lower()}" for s in sg.SIGNALS) + ",\n" + ",\n".join(
    f"       count(*) FILTER (WHERE risk_label = '{r}') AS n_{r}" for r in sg.RISK_LABELS) + """
FROM signals GROUP BY 1"""

TOP_SIGNAL_HOURS_SQL = "WITH" + HORIZON_CTE + """
SELECT series_id, list, CAST(rk AS INT) AS rank, forecast_time, y_pred, risk_score, decision_signal FROM (
  SELECT *, 'high_price' AS list,
         row_number() OVER (PARTITION BY series_id ORDER BY y_pred DESC, forecast_time) AS rk
  FROM signals WHERE price_regime = 'high'
  UNION ALL
  SELECT *, 'risk',
         row_number() OVER (PARTITION BY series_id ORDER BY risk_score DESC, y_pred DESC, forecast_time)
  FROM signals
) WHERE rk <= 5"""

SETTLEMENT_CTE = CLEAN_PRICE_CTE + "," + CLEAN_SMF_CTE + "," + CLEAN_GENERATION_CTE.replace(
    "gen_local AS (", "gen_local AS (", 1) + "," + HORIZON_CTE + """,
market AS (SELECT p.series_id, p.date, p.ptf FROM clean_price p JOIN clean_smf s ON p.series_id = s.series_id AND p.date = s.date),
priced AS (
  SELECT g.series_id, g.forecast_time, g.decision_signal, g.risk_label, g.y_pred, ms.base_mwh AS base,
         coalesce(m.ptf, g.y_pred) AS ptf, coalesce(s.smf, coalesce(m.ptf, g.y_pred) * 1.0) AS smf,
         coalesce(cg.generation, ms.base_mwh) AS actual_generation_mwh,
         CASE g.decision_signal WHEN 'HIGH_VALUE_HOUR' THEN 1.20 WHEN 'HIGH_PRICE_BUT_RISKY' THEN 1.05
              WHEN 'LOW_PRICE_VOLATILE' THEN 0.90 WHEN 'LOW_VALUE_HOUR' THEN 0.80 ELSE 1.00 END::DOUBLE AS strategy_multiplier
  FROM signals g JOIN market_series ms ON g.series_id = ms.series_id
  LEFT JOIN market m ON m.series_id = g.series_id AND m.date = g.forecast_time
  LEFT JOIN clean_smf s ON s.series_id = g.series_id AND s.date = g.forecast_time
  LEFT JOIN clean_generation cg ON cg.series_id = g.series_id AND cg.date = g.forecast_time
),
bids AS (
  SELECT *, base AS baseline_bid_mwh, greatest(base * strategy_multiplier, 0.0) AS strategy_bid_mwh FROM priced
),
settled AS (
  SELECT series_id, forecast_time, decision_signal, risk_label, y_pred, ptf, smf, strategy_multiplier,
         actual_generation_mwh, baseline_bid_mwh, strategy_bid_mwh,
         actual_generation_mwh - baseline_bid_mwh AS baseline_imbalance_mwh,
         actual_generation_mwh - strategy_bid_mwh AS strategy_imbalance_mwh,
         baseline_bid_mwh * ptf AS baseline_dayahead_revenue,
         strategy_bid_mwh * ptf AS strategy_dayahead_revenue,
         strategy_bid_mwh * ptf - baseline_bid_mwh * ptf AS delta_dayahead_revenue,
         (actual_generation_mwh - baseline_bid_mwh) * smf AS baseline_imbalance_cashflow,
         (actual_generation_mwh - strategy_bid_mwh) * smf AS strategy_imbalance_cashflow,
         (actual_generation_mwh - strategy_bid_mwh) * smf - (actual_generation_mwh - baseline_bid_mwh) * smf AS delta_imbalance_cashflow,
         baseline_bid_mwh * ptf + (actual_generation_mwh - baseline_bid_mwh) * smf AS baseline_total_revenue,
         strategy_bid_mwh * ptf + (actual_generation_mwh - strategy_bid_mwh) * smf AS strategy_total_revenue,
         (strategy_bid_mwh * ptf + (actual_generation_mwh - strategy_bid_mwh) * smf)
           - (baseline_bid_mwh * ptf + (actual_generation_mwh - baseline_bid_mwh) * smf) AS delta_total_revenue,
         abs(actual_generation_mwh - baseline_bid_mwh) AS baseline_abs_imbalance_mwh,
         abs(actual_generation_mwh - strategy_bid_mwh) AS strategy_abs_imbalance_mwh,
         abs(actual_generation_mwh - strategy_bid_mwh) - abs(actual_generation_mwh - baseline_bid_mwh) AS delta_abs_imbalance_mwh
  FROM bids
)"""

SETTLEMENT_BACKTEST_SQL = SETTLEMENT_CTE + "\nSELECT * FROM settled"

BACKTEST_SUMMARY_SQL = SETTLEMENT_CTE + """
SELECT series_id, rows, first_forecast_time, last_forecast_time, baseline_revenue, strategy_revenue,
       strategy_revenue - baseline_revenue AS gain,
       CASE WHEN baseline_revenue <> 0 THEN 100 * (strategy_revenue - baseline_revenue) / baseline_revenue END AS gain_pct,
       baseline_abs_imbalance, strategy_abs_imbalance, baseline_abs_imbalance - strategy_abs_imbalance AS imbalance_reduction
FROM (
  SELECT series_id, count(*) AS rows, min(forecast_time) AS first_forecast_time, max(forecast_time) AS last_forecast_time,
         sum(baseline_total_revenue) AS baseline_revenue, sum(strategy_total_revenue) AS strategy_revenue,
         sum(baseline_abs_imbalance_mwh) AS baseline_abs_imbalance, sum(strategy_abs_imbalance_mwh) AS strategy_abs_imbalance
  FROM settled GROUP BY 1
)"""

BEST_WORST_HOURS_SQL = SETTLEMENT_CTE + """
SELECT series_id, list, CAST(rk AS INT) AS rank, forecast_time, delta_total_revenue, decision_signal FROM (
  SELECT *, 'best' AS list, row_number() OVER (PARTITION BY series_id ORDER BY delta_total_revenue DESC, forecast_time) AS rk
  FROM settled
  UNION ALL
  SELECT *, 'worst', row_number() OVER (PARTITION BY series_id ORDER BY delta_total_revenue ASC, forecast_time)
  FROM settled
) WHERE rk <= 5"""
