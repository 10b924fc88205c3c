"""Prediction-history jobs: store maintenance, evaluation against actuals and monitoring views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourcast.operators import history as hist
from hourcast.operators.clean import keep_best
from hourcast.operators.evaluation import evaluate, histogram, metric_aggs
from hourcast.plans.feeds import CLEAN_PRICE_CTE, clean_price
from hourcast.sources.tables import read_table

KEYS = ["series_id"]
DEFAULT_CLOCK = dt.datetime(2025, 1, 1, 0, 0, 0)
DEFAULT_MODEL_VERSION = "v20240918_2231"

EVALUATION_COLUMNS = ["series_id", "forecast_time", "model_version", "prediction_type", "feature_time", "run_id",
                      "created_at", "y_pred", "y_true", "actual_available", "error", "abs_error", "squared_error",
                      "ape", "evaluation_created_at"]


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_history")


def latest_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return hist.latest_per_hour(_history(spark, data_dir)).select(
        "series_id", "forecast_time", "y_pred", "model_version", "prediction_type", "run_id", "created_at")


def latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return hist.latest_run(_history(spark, data_dir)).select(
        "series_id", "forecast_time", "y_pred", "model_version", "prediction_type", "run_id", "created_at")


def upsert_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store after merging every stored batch: newest row per series, forecast hour, version and type."""
    history = _history(spark, data_dir)
    empty = spark.createDataFrame([], hist.HISTORY_SCHEMA)
    return hist.merge_predictions(empty, history).select(*hist.HISTORY_COLUMNS)


def unscored_rows(spark: SparkSession, data_dir: str, model_version: str = DEFAULT_MODEL_VERSION) -> DataFrame:
    prices = clean_price(spark, data_dir).select("series_id", "date")
    return hist.unscored(prices, _history(spark, data_dir), model_version)


def actual_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_price(spark, data_dir).select("series_id", F.col("date").alias("forecast_time"), F.col("ptf").alias("y_true"))


def evaluations(spark: SparkSession, data_dir: str, clock: dt.datetime = DEFAULT_CLOCK) -> DataFrame:
    stored = hist.stored_predictions(_history(spark, data_dir))
    return evaluate(stored, actual_prices(spark, data_dir), KEYS, clock).select(*EVALUATION_COLUMNS)


def evaluate_forecasts(spark: SparkSession, data_dir: str, clock: dt.datetime = DEFAULT_CLOCK) -> DataFrame:
    return evaluations(spark, data_dir, clock)


def _evaluated(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluations(spark, data_dir).filter(F.col("actual_available"))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _evaluated(spark, data_dir).groupBy("series_id", "model_version", "prediction_type").agg(
        *metric_aggs(F.col("abs_error"), F.col("squared_error"), F.col("ape")))


def grouped_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics per series overall, by type, by version and by both, in one grouping-sets aggregate."""
    ev = _evaluated(spark, data_dir)
    s, v, t = F.col("series_id"), F.col("model_version"), F.col("prediction_type")
    agg = ev.groupingSets([[s], [s, t], [s, v], [s, v, t]], s, v, t).agg(
        *metric_aggs(F.col("abs_error"), F.col("squared_error"), F.col("ape")),
        F.grouping_id().alias("_g"),
    )
    label = F.when(F.col("_g") == 3, "overall").when(F.col("_g") == 2, "type").when(F.col("_g") == 1, "version").otherwise("version_type")
    return agg.select("series_id", label.alias("grouping"), "model_version", "prediction_type", "n", "mae", "rmse", "mape")


def evaluation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = evaluations(spark, data_dir)
    has = F.col("actual_available")
    return ev.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(has).alias("with_actual"), F.count_if(~has).alias("without_actual"),
        F.min("forecast_time").alias("first_forecast"), F.max("forecast_time").alias("last_forecast"),
        F.min(F.when(has, F.col("forecast_time"))).alias("first_evaluated"),
        F.max(F.when(has, F.col("forecast_time"))).alias("last_evaluated"),
    )


def monitor_kpis(spark: SparkSession, data_dir: str, mape_warn: float = 20.0) -> DataFrame:
    ev = evaluations(spark, data_dir)
    has = F.col("actual_available")
    out = ev.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(has).alias("evaluated"),
        F.avg(F.when(has, F.col("abs_error"))).alias("mae"),
        F.sqrt(F.avg(F.when(has, F.col("squared_error")))).alias("rmse"),
        F.avg(F.when(has, F.col("ape"))).alias("mape"),
        F.avg(F.when(has, F.col("error"))).alias("bias"),
    )
    label = F.when(F.col("bias") > 0, "under").when(F.col("bias") < 0, "over").otherwise("none")
    return out.withColumn("bias_label", label).withColumn("mape_warning", F.coalesce(F.col("mape") > mape_warn, F.lit(False)))


def mae_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return _evaluated(spark, data_dir).groupBy("series_id", F.hour("forecast_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("abs_error").alias("mae"))


def daily_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = _evaluated(spark, data_dir).groupBy("series_id", F.to_date("forecast_time").alias("day")).agg(
        F.avg("abs_error").alias("mae"))
    w = Window.partitionBy(*KEYS).orderBy("day").rowsBetween(-6, 0)
    return daily.withColumn("mae_7", F.avg("mae").over(w))


def error_histogram(spark: SparkSession, data_dir: str, bins: int = 60) -> DataFrame:
    return histogram(_evaluated(spark, data_dir), KEYS, "error", bins)


def worst_errors(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    w = Window.partitionBy(*KEYS).orderBy(F.desc("abs_error"), "forecast_time", "model_version", "prediction_type")
    ranked = _evaluated(spark, data_dir).withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("series_id", "rank", "forecast_time", "model_version", "prediction_type", "y_pred", "y_true", "abs_error")


def forecast_freshness(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_CLOCK) -> DataFrame:
    run = hist.latest_run(_history(spark, data_dir)).filter(F.col("forecast_time").isNotNull())
    day = F.lit(as_of.date())
    return run.groupBy(*KEYS).agg(
        F.max("created_at").alias("created_at"), F.max("forecast_time").alias("last_forecast"),
        F.count_if(F.to_date("forecast_time") == day).alias("rows_today"),
    ).withColumn("stale", F.col("last_forecast") < F.lit(dt.datetime.combine(as_of.date(), dt.time())).cast("timestamp_ntz"))


def upcoming_forecast(spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_CLOCK, hours: int = 24) -> DataFrame:
    """Newest forecasts for [now, now + 24h); a series with none falls back to its latest run's last 24 hours."""
    start = now.replace(minute=0, second=0, microsecond=0)
    end = start + dt.timedelta(hours=hours)
    cols = ["series_id", "forecast_time", "y_pred", "model_version", "prediction_type", "created_at"]
    history = _history(spark, data_dir)
    newest = hist.latest_per_hour(history)
    ahead = newest.filter((F.col("forecast_time") >= F.lit(start).cast("timestamp_ntz"))
                          & (F.col("forecast_time") < F.lit(end).cast("timestamp_ntz"))).select(*cols)
    run = hist.latest_run(history).filter(F.col("forecast_time").isNotNull())
    run_newest = hist.latest_per_hour(run)
    w = Window.partitionBy(*KEYS).orderBy(F.desc("forecast_time"))
    tail = run_newest.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= hours).select(*cols)
    fallback = tail.join(ahead.select(*KEYS).distinct(), KEYS, "left_anti")
    return ahead.unionByName(fallback)


def recent_rows(spark: SparkSession, data_dir: str, n: int = 168) -> DataFrame:
    if not 24 <= n <= 720:
        raise ValueError("n must lie in 24..720")
    ev = evaluations(spark, data_dir)
    newest = keep_best(ev, ["series_id", "forecast_time"], ["created_at", "model_version", "prediction_type"],
                       ["y_pred", "y_true", "actual_available"])
    w = Window.partitionBy(*KEYS).orderBy(F.desc("forecast_time"))
    ranked = newest.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return ranked.select("series_id", "rank", "forecast_time", "y_pred", "y_true", (~F.col("actual_available")).alias("is_future"))


def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct versions and run types with their forecast-time ranges, and the overall range."""
    h = _history(spark, data_dir)
    entries = F.array(
        F.struct(F.lit("model_version").alias("kind"), F.col("model_version").alias("value")),
        F.struct(F.lit("prediction_type").alias("kind"), F.col("prediction_type").alias("value")),
    )
    per_value = h.select("forecast_time", F.inline(entries)).filter(F.col("value").isNotNull()).groupBy("kind", "value").agg(
        F.min("forecast_time").alias("first"), F.max("forecast_time").alias("last"))
    overall = h.agg(F.min("forecast_time").alias("first"), F.max("forecast_time").alias("last")).select(
        F.lit("time_range").alias("kind"), F.lit(None).cast("string").alias("value"), "first", "last")
    return per_value.unionByName(overall)


def _filter_view(df: DataFrame, versions, types, date_range, time: str = "forecast_time") -> DataFrame:
    """Monitoring filters: version and type lists (empty means all) and a whole-day date range."""
    if versions:
        df = df.filter(F.col("model_version").isin(list(versions)))
    if types:
        df = df.filter(F.col("prediction_type").isin(list(types)))
    if date_range is not None:
        lo, hi = date_range
        df = df.filter((F.col(time) >= F.lit(dt.datetime.combine(lo, dt.time())).cast("timestamp_ntz"))
                       & (F.col(time) < F.lit(dt.datetime.combine(hi + dt.timedelta(days=1), dt.time())).cast("timestamp_ntz")))
    return df


def forecast_overview(spark: SparkSession, data_dir: str, versions=(), types=(), date_range=None,
                      latest_run_only: bool = False) -> DataFrame:
    """Filtered newest predictions joined to filtered evaluations on forecast hour.

    Both sides are filtered the same way and reduced to the newest row per
    (series, forecast hour); evaluations of series with no predictions are kept.
    """
    history = _history(spark, data_dir).filter(F.col("forecast_time").isNotNull())
    preds = _filter_view(history, versions, types, date_range)
    ev = _filter_view(evaluations(spark, data_dir), versions, types, date_range)
    if latest_run_only:
        preds = hist.latest_run(preds)
        ev = hist.latest_run(ev)
    p = hist.latest_per_hour(preds)
    e = keep_best(ev, ["series_id", "forecast_time"], ["created_at", "model_version", "prediction_type"],
                  ["y_true", "actual_available", "error", "abs_error", "ape"])
    joined = p.join(e, ["series_id", "forecast_time"], "left").withColumn(
        "actual_available", F.coalesce("actual_available", F.lit(False)))
    orphans = e.join(p.select("series_id").distinct(), "series_id", "left_anti").select(
        "series_id", "forecast_time", F.lit(None).cast("double").alias("y_pred"),
        F.lit(None).cast("string").alias("model_version"), F.lit(None).cast("string").alias("prediction_type"),
        F.lit(None).cast("string").alias("run_id"), F.lit(None).cast("timestamp_ntz").alias("created_at"),
        "y_true", "actual_available", "error", "abs_error", "ape")
    return joined.unionByName(orphans)


# ---------------------------------------------------------------- SQL of the results

LATEST_PER_HOUR_SQL = """
SELECT series_id, forecast_time, y_pred, model_version, prediction_type, run_id, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id, forecast_time
             ORDER BY created_at DESC NULLS LAST, model_version DESC NULLS LAST, prediction_type DESC NULLS LAST,
                      run_id DESC NULLS LAST, y_pred DESC NULLS LAST) AS rn
  FROM prediction_history WHERE forecast_time IS NOT NULL
) WHERE rn = 1"""

LATEST_RUN_SQL = """
SELECT series_id, forecast_time, y_pred, model_version, prediction_type, run_id, created_at FROM (
  SELECT *, max(created_at) OVER (PARTITION BY series_id) AS newest FROM prediction_history
) WHERE created_at = newest"""

UPSERT_PREDICTIONS_SQL = """
SELECT series_id, forecast_time, model_version, prediction_type, feature_time, y_pred, run_id, created_at,
       lag_24, lag_168, hour, day_of_week, is_weekend FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id, forecast_time, model_version, prediction_type
             ORDER BY created_at DESC NULLS LAST, run_id DESC NULLS LAST, y_pred DESC NULLS LAST,
                      feature_time DESC NULLS LAST, lag_24 DESC NULLS LAST, lag_168 DESC NULLS LAST,
                      hour DESC NULLS LAST, day_of_week DESC NULLS LAST, is_weekend DESC NULLS LAST) AS rn
  FROM prediction_history
  WHERE forecast_time IS NOT NULL AND model_version IS NOT NULL AND prediction_type IS NOT NULL AND y_pred IS NOT NULL
) WHERE rn = 1"""

UNSCORED_ROWS_SQL = CLEAN_PRICE_CTE + """
SELECT c.series_id, c.date FROM clean_price c
WHERE NOT EXISTS (
  SELECT 1 FROM prediction_history h
  WHERE h.series_id = c.series_id AND h.model_version = 'v20240918_2231'
    AND h.forecast_time IS NOT NULL AND h.forecast_time = c.date + INTERVAL 24 HOUR
)"""

EVALUATION_CTE = CLEAN_PRICE_CTE + """,
stored AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, forecast_time, model_version, prediction_type
               ORDER BY created_at DESC NULLS LAST, run_id DESC NULLS LAST, y_pred DESC NULLS LAST,
                      feature_time DESC NULLS LAST, lag_24 DESC NULLS LAST, lag_168 DESC NULLS LAST,
                      hour DESC NULLS LAST, day_of_week DESC NULLS LAST, is_weekend DESC NULLS LAST) AS rn
    FROM prediction_history
    WHERE forecast_time IS NOT NULL AND y_pred IS NOT NULL AND created_at IS NOT NULL
  ) WHERE rn = 1
),
evaluation AS (
  SELECT s.series_id, s.forecast_time, s.model_version, s.prediction_type, s.feature_time, s.run_id, s.created_at,
         s.y_pred, c.ptf AS y_true, c.ptf IS NOT NULL AS actual_available,
         c.ptf - s.y_pred AS error, abs(c.ptf - s.y_pred) AS abs_error,
         (c.ptf - s.y_pred) * (c.ptf - s.y_pred) AS squared_error,
         CASE WHEN abs(c.ptf) > 1e-6 THEN 100 * abs(c.ptf - s.y_pred) / abs(c.ptf) END AS ape,
         TIMESTAMP '2025-01-01 00:00:00' AS evaluation_created_at
  FROM stored s LEFT JOIN clean_price c ON s.series_id = c.series_id AND s.forecast_time = c.date
),
evaluated AS (SELECT * FROM evaluation WHERE actual_available)"""

EVALUATE_FORECASTS_SQL = EVALUATION_CTE + "\nSELECT * FROM evaluation"

_METRICS = "count(*) AS n, avg(abs_error) AS mae, sqrt(avg(squared_error)) AS rmse, avg(ape) AS mape"

REGRESSION_METRICS_SQL = EVALUATION_CTE + f"""
SELECT series_id, model_version, prediction_type, {_METRICS} FROM evaluated GROUP BY 1, 2, 3"""

GROUPED_METRICS_SQL = EVALUATION_CTE + f"""
SELECT series_id, 'overall' AS grouping, CAST(NULL AS VARCHAR) AS model_version, CAST(NULL AS VARCHAR) AS prediction_type,
       {_METRICS} FROM evaluated GROUP BY 1
UNION ALL
SELECT series_id, 'type', NULL, prediction_type, {_METRICS} FROM evaluated GROUP BY series_id, prediction_type
UNION ALL
SELECT series_id, 'version', model_version, NULL, {_METRICS} FROM evaluated GROUP BY series_id, model_version
UNION ALL
SELECT series_id, 'version_type', model_version, prediction_type, {_METRICS} FROM evaluated
GROUP BY series_id, model_version, prediction_type"""

EVALUATION_COVERAGE_SQL = EVALUATION_CTE + """
SELECT series_id, count(*) AS rows, count(*) FILTER (WHERE actual_available) AS with_actual,
       count(*) FILTER (WHERE NOT actual_available) AS without_actual,
       min(forecast_time) AS first_forecast, max(forecast_time) AS last_forecast,
       min(forecast_time) FILTER (WHERE actual_available) AS first_evaluated,
       max(forecast_time) FILTER (WHERE actual_available) AS last_evaluated
FROM evaluation GROUP BY 1"""

MONITOR_KPIS_SQL = EVALUATION_CTE + """
SELECT *, CASE WHEN bias > 0 THEN 'under' WHEN bias < 0 THEN 'over' ELSE 'none' END AS bias_label,
       coalesce(mape > 20, false) AS mape_warning
FROM (
  SELECT series_id, count(*) AS rows, count(*) FILTER (WHERE actual_available) AS evaluated,
         avg(abs_error) FILTER (WHERE actual_available) AS mae,
         sqrt(avg(squared_error) FILTER (WHERE actual_available)) AS rmse,
         avg(ape) FILTER (WHERE actual_available) AS mape,
         avg(error) FILTER (WHERE actual_available) AS bias
  FROM evaluation GROUP BY 1
)"""

MAE_BY_HOUR_SQL = EVALUATION_CTE + """
SELECT series_id, CAST(hour(forecast_time) AS INT) AS hour, count(*) AS n, avg(abs_error) AS mae FROM evaluated GROUP BY 1, 2"""

DAILY_MAE_SQL = EVALUATION_CTE + """
SELECT series_id, day, mae, avg(mae) OVER (PARTITION BY series_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS mae_7
FROM (SELECT series_id, CAST(forecast_time AS DATE) AS day, avg(abs_error) AS mae FROM evaluated GROUP BY 1, 2)"""

ERROR_HISTOGRAM_SQL = EVALUATION_CTE + """,
b AS (
  SELECT e.series_id, e.error, s.lo, s.hi, s.mean_error,
         CASE WHEN s.hi = s.lo THEN 1 ELSE least(CAST(floor((e.error - s.lo) / ((s.hi - s.lo) / 60)) AS BIGINT) + 1, 60) END AS bin
  FROM evaluated e JOIN (SELECT series_id, min(error) AS lo, max(error) AS hi, avg(error) AS mean_error
                         FROM evaluated GROUP BY 1) s ON e.series_id = s.series_id
)
SELECT series_id, CAST(bin AS INT) AS bin, lo + (bin - 1) * ((hi - lo) / 60) AS bin_lo,
       CASE WHEN bin = 60 THEN hi ELSE lo + bin * ((hi - lo) / 60) END AS bin_hi,
       count(*) AS count, mean_error
FROM b GROUP BY series_id, bin, lo, hi, mean_error"""

WORST_ERRORS_SQL = EVALUATION_CTE + """
SELECT series_id, CAST(rk AS INT) AS rank, forecast_time, model_version, prediction_type, y_pred, y_true, abs_error FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id
             ORDER BY abs_error DESC, forecast_time, model_version, prediction_type) AS rk FROM evaluated
) WHERE rk <= 20"""

FORECAST_FRESHNESS_SQL = """
WITH run AS (
  SELECT * FROM (SELECT *, max(created_at) OVER (PARTITION BY series_id) AS newest FROM prediction_history)
  WHERE created_at = newest AND forecast_time IS NOT NULL
)
SELECT series_id, max(created_at) AS created_at, max(forecast_time) AS last_forecast,
       count(*) FILTER (WHERE CAST(forecast_time AS DATE) = DATE '2025-01-01') AS rows_today,
       max(forecast_time) < TIMESTAMP '2025-01-01 00:00:00' AS stale
FROM run GROUP BY 1"""

UPCOMING_FORECAST_SQL = """
WITH newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, forecast_time
               ORDER BY created_at DESC NULLS LAST, model_version DESC NULLS LAST, prediction_type DESC NULLS LAST,
                        run_id DESC NULLS LAST, y_pred DESC NULLS LAST) AS rn
    FROM prediction_history WHERE forecast_time IS NOT NULL
  ) WHERE rn = 1
),
ahead AS (
  SELECT series_id, forecast_time, y_pred, model_version, prediction_type, created_at FROM newest
  WHERE forecast_time >= TIMESTAMP '2025-01-01 00:00:00' AND forecast_time < TIMESTAMP '2025-01-02 00:00:00'
),
run AS (
  SELECT * FROM (SELECT *, max(created_at) OVER (PARTITION BY series_id) AS newest_at FROM prediction_history)
  WHERE created_at = newest_at AND forecast_time IS NOT NULL
),
run_newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, forecast_time
               ORDER BY created_at DESC NULLS LAST, model_version DESC NULLS LAST, prediction_type DESC NULLS LAST,
                        run_id DESC NULLS LAST, y_pred DESC NULLS LAST) AS rn2
    FROM run
  ) WHERE rn2 = 1
),
tail AS (
  SELECT series_id, forecast_time, y_pred, model_version, prediction_type, created_at FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY forecast_time DESC) AS rt FROM run_newest
  ) WHERE rt <= 24
)
SELECT * FROM ahead
UNION ALL
SELECT * FROM tail WHERE series_id NOT IN (SELECT series_id FROM ahead)"""

RECENT_ROWS_SQL = EVALUATION_CTE + """,
nw AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, forecast_time
               ORDER BY created_at DESC, model_version DESC, prediction_type DESC) AS r1
    FROM evaluation
  ) WHERE r1 = 1
)
SELECT series_id, CAST(rk AS INT) AS rank, forecast_time, y_pred, y_true, NOT actual_available AS is_future FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY forecast_time DESC) AS rk FROM nw
) WHERE rk <= 168"""

FILTER_DOMAINS_SQL = """
SELECT 'model_version' AS kind, model_version AS value, min(forecast_time) AS first, max(forecast_time) AS last
FROM prediction_history WHERE model_version IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'prediction_type', prediction_type, min(forecast_time), max(forecast_time)
FROM prediction_history WHERE prediction_type IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'time_range', NULL, min(forecast_time), max(forecast_time) FROM prediction_history"""
