"""Features, splits and weights over each series' clean prices.

Every job here reads clean prices partitioned by series, so the raw feed is
shuffled once and the dedupe aggregate and the per-series window run in the
same stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourcast.functions.columns import rolling, with_rolling
from hourcast.operators.features import (
    PRICE_LAGS,
    ROLLING_WINDOWS,
    calendar_columns,
    diff_columns,
    lag_columns,
    quantile_bounds,
    recency_weight,
    regime_columns,
    rolling_columns,
    series_window,
    spike_columns,
    with_split,
)
from hourcast.plans.feeds import CLEAN_PRICE_CTE, clean_price

KEYS = ["series_id"]


def _prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean prices as x."""
    return clean_price(spark, data_dir, by_series=True).select("series_id", "date", F.col("ptf").alias("x"))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prices(spark, data_dir).select("series_id", "date", *[c.alias(n) for n, c in calendar_columns().items()])


def price_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    w = series_window(KEYS, "date")
    cols = lag_columns("x", w, PRICE_LAGS)
    return _prices(spark, data_dir).select("series_id", "date", *[c.alias(n) for n, c in cols.items()])


def price_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    w = series_window(KEYS, "date")
    cols = rolling_columns("x", ROLLING_WINDOWS)
    order = [f"rolling_{s}_{n}" for n in ROLLING_WINDOWS for s in ("mean", "std", "min", "max")]
    return with_rolling(_prices(spark, data_dir), w, ["x"]).select("series_id", "date", *[cols[n].alias(n) for n in order])


def fitting_rows(prices: DataFrame, ratios=(0.70, 0.15, 0.15)) -> DataFrame:
    """Each series' train and validation rows: the first floor(0.70n) + floor(0.15n) rows."""
    split = with_split(prices, KEYS, "date", ratios, drop_empty=False)
    return split.filter(F.col("_pos") <= F.col("_n_train") + F.col("_n_val"))


def clip_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return quantile_bounds(fitting_rows(_prices(spark, data_dir).select(*KEYS, "date", "x")), KEYS, "x")


def approx_clip_bounds(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Sketch-based bounds: rank error at most 1/accuracy of the fitting rows, memory bounded per series."""
    prices = _prices(spark, data_dir).select(*KEYS, "date", "x")
    return quantile_bounds(fitting_rows(prices), KEYS, "x", approximate=True, accuracy=accuracy)


def spike_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    prices = _prices(spark, data_dir)
    bounds = quantile_bounds(fitting_rows(prices.select(*KEYS, "date", "x")), KEYS, "x")
    w = series_window(KEYS, "date")
    cols = spike_columns("x", w, F.col("q_low"), F.col("q_high"))
    # Bounds are one row per series, joined before the window so both share the series partitioning.
    bounded = with_rolling(prices.join(bounds, KEYS, "left"), w, ["x"], ("std",))
    return bounded.select("series_id", "date", *[c.alias(n) for n, c in cols.items()])


def regime_features(spark: SparkSession, data_dir: str) -> DataFrame:
    w = series_window(KEYS, "date")
    cols = regime_columns("x", w)
    cols.update(diff_columns("x", w, (1, 24, 168)))
    order = ["ptf_ratio_24", "ptf_ratio_168", "ptf_above_mean_24", "ptf_above_mean_168", "ptf_zscore_24",
             "diff_1", "diff_24", "diff_168"]
    return with_rolling(_prices(spark, data_dir), w, ["x"], ("mean", "std", "min")).select("series_id", "date", *[cols[n].alias(n) for n in order])


def chronological_split(spark: SparkSession, data_dir: str, ratios=(0.70, 0.15, 0.15)) -> DataFrame:
    return with_split(_prices(spark, data_dir), KEYS, "date", ratios).select("series_id", "date", "split")


def recency_weights(spark: SparkSession, data_dir: str, half_life_years: float = 2.5, min_weight: float = 0.20) -> DataFrame:
    fit = with_split(_prices(spark, data_dir), KEYS, "date").filter(F.col("split") != "test")
    newest = F.max("date").over(Window.partitionBy(*KEYS))
    age = F.timestamp_diff("DAY", F.col("date"), newest)
    return fit.select("series_id", "date", age.alias("age_days")).withColumn(
        "weight", recency_weight(F.col("age_days"), half_life_years, min_weight)
    )


def linear_weights(spark: SparkSession, data_dir: str, low: float = 1.0, high: float = 3.0) -> DataFrame:
    train = with_split(_prices(spark, data_dir), KEYS, "date").filter(F.col("split") == "train")
    m = F.col("_n_train")
    i = F.col("_pos") - 1
    weight = F.when(m <= 1, F.lit(low)).otherwise(F.lit(low) + F.lit(high - low) * i / (m - 1))
    return train.select("series_id", "date", weight.alias("weight"))


def naive_baseline(spark: SparkSession, data_dir: str, horizon: int = 24, lag: int = 24) -> DataFrame:
    """Error of predicting x[t+horizon] with x[t-lag] over each series' test rows."""
    w = series_window(KEYS, "date")
    pairs = _prices(spark, data_dir).select(
        "series_id", "date", F.lead("x", horizon).over(w).alias("y_true"), F.lag("x", lag).over(w).alias("y_pred")
    ).filter(F.col("y_true").isNotNull() & F.col("y_pred").isNotNull())
    test = with_split(pairs, KEYS, "date").filter(F.col("split") == "test")
    from hourcast.operators.evaluation import regression_metrics

    return regression_metrics(test, KEYS, "y_true", "y_pred").select("series_id", "n", "mae", "rmse", "mape")


def rolling_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    w = series_window(KEYS, "date")
    cols = [rolling("x", s, n).alias(f"{s}_{n}") for n in ROLLING_WINDOWS for s in ("mean", "std")]
    return with_rolling(_prices(spark, data_dir), w, ["x"], ("mean", "std"), include_current=True).select("series_id", "date", *cols)


def recent_period(spark: SparkSession, data_dir: str, days: int = 14) -> DataFrame:
    prices = _prices(spark, data_dir).withColumn("_last", F.max("date").over(Window.partitionBy(*KEYS)))
    return prices.filter(F.col("date") > F.timestamp_add("DAY", F.lit(-days), F.col("_last"))).select(
        "series_id", "date", F.col("x").alias("ptf")
    )


def lag_sample(spark: SparkSession, data_dir: str, seed: int = 42, size: int = 5000) -> DataFrame:
    """A seeded sample without replacement of complete (price, lag 1, 24, 168) rows per series.

    Rows are ranked by md5 of (seed, series, time), a deterministic pseudo-random
    order independent of partitioning, and the first `size` per series are kept.
    """
    w = series_window(KEYS, "date")
    rows = _prices(spark, data_dir).select(
        "series_id", "date", F.col("x").alias("ptf"),
        *[F.lag("x", k).over(w).alias(f"lag_{k}") for k in (1, 24, 168)],
    ).filter(F.col("lag_1").isNotNull() & F.col("lag_24").isNotNull() & F.col("lag_168").isNotNull())
    draw = F.md5(F.concat_ws("|", F.lit(str(seed)), F.col("series_id").cast("string"), F.col("date").cast("string")))
    ranked = rows.withColumn("_rank", F.row_number().over(Window.partitionBy(*KEYS).orderBy(draw, "date")))
    return ranked.filter(F.col("_rank") <= size).drop("_rank")


def lag_correlation(spark: SparkSession, data_dir: str, lags=(1, 24, 168)) -> DataFrame:
    """Pearson correlation of price with its k-row lag, per series and k."""
    w = series_window(KEYS, "date")
    pairs = _prices(spark, data_dir).select(
        "series_id", "x", F.array(*[F.struct(F.lit(k).alias("lag"), F.lag("x", k).over(w).alias("y")) for k in lags]).alias("_l")
    ).select("series_id", "x", F.inline("_l")).filter(F.col("y").isNotNull())
    stats = pairs.groupBy("series_id", "lag").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_samp("x", "y").alias("_cov"),
        F.stddev_samp("x").alias("_sx"),
        F.stddev_samp("y").alias("_sy"),
    )
    corr = F.when((F.col("n") >= 2) & (F.col("_sx") > 0) & (F.col("_sy") > 0),
                  F.try_divide(F.col("_cov"), F.col("_sx") * F.col("_sy")))
    return stats.select("series_id", F.col("lag").cast("int").alias("lag"), "n", corr.alias("corr"))


def autocorrelation(spark: SparkSession, data_dir: str, max_lag: int = 200) -> DataFrame:
    """ACF for lags 0..max_lag with one overall mean per series.

    The lagged sums of products for every lag come from one FFT of the
    series' centred prices, O(n log n) instead of O(n * max_lag).  Each
    group is one series' clean hourly history, bounded by the stored span.
    A lag appears when the series has more rows than the lag; a constant
    series has null values.
    """
    import numpy as np
    import pandas as pd

    def acf(pdf: pd.DataFrame) -> pd.DataFrame:
        x = pdf.sort_values("date")["x"].to_numpy(dtype=float)
        c = x - x.mean()
        n, size = len(c), 1 << (2 * len(c) - 1).bit_length()
        spectrum = np.fft.rfft(c, size)
        sums = np.fft.irfft(spectrum * np.conj(spectrum), size)[: min(max_lag, n - 1) + 1]
        den = float(np.dot(c, c))
        # The rounded mean of equal values can differ from them, so the values themselves tell a constant series.
        values = sums / den if x.min() < x.max() and den > 0 else np.full(len(sums), np.nan)
        return pd.DataFrame({"series_id": pdf["series_id"].iloc[0], "lag": np.arange(len(sums), dtype="int32"),
                             "acf": values})

    out = _prices(spark, data_dir).select(*KEYS, "date", "x").groupBy(*KEYS).applyInPandas(
        acf, "series_id bigint, lag int, acf double")
    return out.withColumn("acf", F.when(~F.isnan("acf"), F.col("acf")))


# ---------------------------------------------------------------- SQL of the results

SERIES_ROWS_CTE = CLEAN_PRICE_CTE + """,
numbered AS (
  SELECT series_id, date, ptf AS x,
         row_number() OVER (PARTITION BY series_id ORDER BY date) AS pos,
         count(*) OVER (PARTITION BY series_id) AS n
  FROM clean_price
),
splits AS (
  SELECT *, floor(n * 0.70::DOUBLE) AS n_train, floor(n * 0.15::DOUBLE) AS n_val FROM numbered
)"""

CALENDAR_FEATURES_SQL = CLEAN_PRICE_CTE + """
SELECT series_id, date, hour(date) AS hour, isodow(date) - 1 AS day_of_week,
       CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       sin(2 * pi() * hour(date) / 24) AS hour_sin, cos(2 * pi() * hour(date) / 24) AS hour_cos,
       sin(2 * pi() * (isodow(date) - 1) / 7) AS dow_sin, cos(2 * pi() * (isodow(date) - 1) / 7) AS dow_cos
FROM clean_price"""

PRICE_LAG_FEATURES_SQL = CLEAN_PRICE_CTE + """
SELECT series_id, date,
""" + ",\n".join(f"  lag(ptf, {k}) OVER (PARTITION BY series_id ORDER BY date) AS lag_{k}" for k in PRICE_LAGS) + """
FROM clean_price"""


def _full(fn: str, n: int, include_current: bool = False, x: str = "ptf") -> str:
    frame = f"ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW" if include_current else f"ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING"
    w = f"OVER (PARTITION BY series_id ORDER BY date {frame})"
    return f"CASE WHEN count({x}) {w} = {n} THEN {fn}({x}) {w} END"


PRICE_ROLLING_FEATURES_SQL = CLEAN_PRICE_CTE + """
SELECT series_id, date,
""" + ",\n".join(
    f"  {_full(fn, n)} AS rolling_{name}_{n}"
    for n in ROLLING_WINDOWS for name, fn in (("mean", "avg"), ("std", "stddev_samp"), ("min", "min"), ("max", "max"))
) + """
FROM clean_price"""

CLIP_BOUNDS_SQL = SERIES_ROWS_CTE + """
SELECT series_id, quantile_cont(x, 0.01) AS q_low, quantile_cont(x, 0.99) AS q_high
FROM splits WHERE pos <= n_train + n_val GROUP BY series_id"""

_LAG = "lag(ptf, {k}) OVER (PARTITION BY series_id ORDER BY date)"

SPIKE_FLAGS_SQL = (
    SERIES_ROWS_CTE + """,
bounds AS (
  SELECT series_id, quantile_cont(x, 0.01) AS q_low, quantile_cont(x, 0.99) AS q_high
  FROM splits WHERE pos <= n_train + n_val GROUP BY series_id
),
cb AS (
  SELECT c.*, b.q_low, b.q_high FROM clean_price c LEFT JOIN bounds b ON c.series_id = b.series_id
),
feat AS (
  SELECT series_id, date, q_low, q_high,
         """ + _LAG.format(k=1) + """ AS p1, """ + _LAG.format(k=2) + """ AS p2,
         """ + _full("stddev_samp", 24) + """ AS s24,
         """ + _full("stddev_samp", 168) + """ AS s168
  FROM cb
)
SELECT series_id, date,
       CASE WHEN p1 > q_high THEN 1 ELSE 0 END AS spike_high,
       CASE WHEN p1 < q_low THEN 1 ELSE 0 END AS spike_low,
       CASE WHEN abs(p1 - p2) > 3 * s24 THEN 1 ELSE 0 END AS spike_jump_24,
       CASE WHEN abs(p1 - p2) > 3 * s168 THEN 1 ELSE 0 END AS spike_jump_168
FROM feat""")

REGIME_FEATURES_SQL = CLEAN_PRICE_CTE + """,
feat AS (
  SELECT series_id, date,
         """ + _LAG.format(k=1) + """ AS p1, """ + _LAG.format(k=2) + """ AS p2,
         """ + _LAG.format(k=25) + """ AS p25, """ + _LAG.format(k=169) + """ AS p169,
         """ + _full("avg", 24) + """ AS m24, """ + _full("avg", 168) + """ AS m168,
         """ + _full("stddev_samp", 24) + """ AS s24
  FROM clean_price
)
SELECT series_id, date,
       p1 / (p25 + 1e-6) AS ptf_ratio_24, p1 / (p169 + 1e-6) AS ptf_ratio_168,
       CASE WHEN p1 > m24 THEN 1 ELSE 0 END AS ptf_above_mean_24,
       CASE WHEN p1 > m168 THEN 1 ELSE 0 END AS ptf_above_mean_168,
       (p1 - m24) / (s24 + 1e-6) AS ptf_zscore_24,
       p1 - p2 AS diff_1, p1 - p25 AS diff_24, p1 - p169 AS diff_168
FROM feat"""

CHRONOLOGICAL_SPLIT_SQL = SERIES_ROWS_CTE + """
SELECT series_id, date,
       CASE WHEN pos <= n_train THEN 'train' WHEN pos <= n_train + n_val THEN 'validation' ELSE 'test' END AS split
FROM splits WHERE n_train > 0 AND n_val > 0 AND n - n_train - n_val > 0"""

RECENCY_WEIGHTS_SQL = SERIES_ROWS_CTE + """,
fit AS (
  SELECT series_id, date FROM splits
  WHERE n_train > 0 AND n_val > 0 AND n - n_train - n_val > 0 AND pos <= n_train + n_val
),
aged AS (
  SELECT series_id, date,
         CAST(floor(epoch(max(date) OVER (PARTITION BY series_id) - date) / 86400) AS BIGINT) AS age_days
  FROM fit
)
SELECT series_id, date, age_days,
       least(greatest(exp(-ln(2) * age_days / (365.25 * 2.5)), 0.20), 1.0) AS weight
FROM aged"""

LINEAR_WEIGHTS_SQL = SERIES_ROWS_CTE + """
SELECT series_id, date,
       CASE WHEN n_train <= 1 THEN 1.0 ELSE 1.0 + 2.0 * (pos - 1) / (n_train - 1) END AS weight
FROM splits WHERE n_train > 0 AND n_val > 0 AND n - n_train - n_val > 0 AND pos <= n_train"""

NAIVE_BASELINE_SQL = CLEAN_PRICE_CTE + """,
pairs AS (
  SELECT series_id, date,
         lead(ptf, 24) OVER (PARTITION BY series_id ORDER BY date) AS y_true,
         lag(ptf, 24) OVER (PARTITION BY series_id ORDER BY date) AS y_pred
  FROM clean_price
),
kept AS (
  SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY date) AS pos,
         count(*) OVER (PARTITION BY series_id) AS n
  FROM pairs WHERE y_true IS NOT NULL AND y_pred IS NOT NULL
),
sp AS (SELECT *, floor(n * 0.70::DOUBLE) AS n_train, floor(n * 0.15::DOUBLE) AS n_val FROM kept)
SELECT series_id, count(*) AS n, avg(abs(y_true - y_pred)) AS mae,
       sqrt(avg((y_true - y_pred) * (y_true - y_pred))) AS rmse,
       avg(CASE WHEN abs(y_true) > 1e-6 THEN 100 * abs(y_true - y_pred) / abs(y_true) END) AS mape
FROM sp
WHERE n_train > 0 AND n_val > 0 AND n - n_train - n_val > 0 AND pos > n_train + n_val
GROUP BY series_id"""

ROLLING_TREND_SQL = CLEAN_PRICE_CTE + """
SELECT series_id, date,
       """ + _full("avg", 24, True) + """ AS mean_24,
       """ + _full("stddev_samp", 24, True) + """ AS std_24,
       """ + _full("avg", 168, True) + """ AS mean_168,
       """ + _full("stddev_samp", 168, True) + """ AS std_168
FROM clean_price"""

RECENT_PERIOD_SQL = CLEAN_PRICE_CTE + """
SELECT series_id, date, ptf FROM (
  SELECT *, max(date) OVER (PARTITION BY series_id) AS last FROM clean_price
) WHERE date > last - INTERVAL 14 DAY"""

LAG_SAMPLE_SQL = CLEAN_PRICE_CTE + """,
rows AS (
  SELECT series_id, date, ptf,
         """ + _LAG.format(k=1) + """ AS lag_1,
         """ + _LAG.format(k=24) + """ AS lag_24,
         """ + _LAG.format(k=168) + """ AS lag_168
  FROM clean_price
),
ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY series_id
      ORDER BY md5('42' || '|' || CAST(series_id AS VARCHAR) || '|' || strftime(date, '%Y-%m-%d %H:%M:%S')), date) AS rk
  FROM rows WHERE lag_1 IS NOT NULL AND lag_24 IS NOT NULL AND lag_168 IS NOT NULL
)
SELECT series_id, date, ptf, lag_1, lag_24, lag_168 FROM ranked WHERE rk <= 5000"""

LAG_CORRELATION_SQL = CLEAN_PRICE_CTE + """,
pairs AS (
  SELECT series_id, ptf AS x, k AS lag,
         CASE k WHEN 1 THEN l1 WHEN 24 THEN l24 ELSE l168 END AS y
  FROM (
    SELECT series_id, ptf,
           """ + _LAG.format(k=1) + """ AS l1,
           """ + _LAG.format(k=24) + """ AS l24,
           """ + _LAG.format(k=168) + """ AS l168
    FROM clean_price
  ) CROSS JOIN (VALUES (1), (24), (168)) t(k)
),
stats AS (
  SELECT series_id, lag, count(*) AS n, covar_samp(x, y) AS cv, stddev_samp(x) AS sx, stddev_samp(y) AS sy
  FROM pairs WHERE y IS NOT NULL GROUP BY 1, 2
)
SELECT series_id, CAST(lag AS INT) AS lag, n,
       CASE WHEN n >= 2 AND sx > 0 AND sy > 0 THEN cv / (sx * sy) END AS corr
FROM stats"""

AUTOCORRELATION_SQL = CLEAN_PRICE_CTE + """,
c AS (
  SELECT series_id, row_number() OVER (PARTITION BY series_id ORDER BY date) AS t,
         ptf - avg(ptf) OVER (PARTITION BY series_id) AS c
  FROM clean_price
),
den AS (SELECT series_id, sum(c * c) AS d, count(*) AS n FROM c GROUP BY 1),
num AS (
  SELECT a.series_id, a.t - b.t AS lag, sum(a.c * b.c) AS s
  FROM c a JOIN c b ON a.series_id = b.series_id AND b.t <= a.t AND a.t - b.t <= 200
  GROUP BY 1, 2
)
SELECT num.series_id, CAST(lag AS INT) AS lag, CASE WHEN d <> 0 THEN s / d END AS acf
FROM num JOIN den ON num.series_id = den.series_id"""
