"""Feature matrices for the driver models and the price model.

Driver series (consumption, system marginal price, generation by source) are
kept long: one row per (series, target column, hour), so each column is its own
group and a new source column needs no new code.  Null values stay
in place, so row offsets are the same as in a wide table.

The price matrix is wide, one row per series and hour, joining clean prices
with the market, weather and driver feeds of the series.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourcast.functions.columns import EPS
from hourcast.operators import arrays as ar
from hourcast.operators.clean import GENERATION_SOURCES, WEATHER_VARIABLES, clean_region
from hourcast.operators.features import FORECAST_HORIZON, PRICE_LAGS, ROLLING_WINDOWS, SERIES_LAGS, by_key, quantile_bounds
from hourcast.plans.feeds import CLEAN_LOAD_CTE, LOCAL_OFFSETS_SQL, clean_generation, clean_load, clean_price, clean_smf, clean_weather
from hourcast.plans.price_features import fitting_rows
from hourcast.sources.tables import read_table

CALENDAR = ["hour", "day_of_week", "is_weekend", "hour_sin", "hour_cos", "dow_sin", "dow_cos"]
SERIES_FEATURES = (
    [f"lag_{k}" for k in SERIES_LAGS]
    + [f"rolling_{s}_{n}" for n in ROLLING_WINDOWS for s in ("mean", "std", "min", "max")]
    + ["diff_1", "diff_24", "ratio_24", "ratio_168"]
)
GENERATION_COLUMNS = ("generation", *GENERATION_SOURCES)
DRIVER_TARGETS = ("cons_consumption", "smf_smf", "gen_generation", "gen_naturalGas", "gen_wind", "gen_sun", "gen_biomass")
LONG_KEYS = ["series_id", "target"]


def driver_series(spark: SparkSession, data_dir: str, feeds: Sequence[str] = ("load", "smf", "generation")) -> DataFrame:
    """Clean driver values long: (series_id, target, date, x); NULL values kept."""
    parts = []
    if "load" in feeds:
        parts.append(clean_load(spark, data_dir).select("series_id", F.lit("cons_consumption").alias("target"), "date",
                                                       F.col("consumption").alias("x")))
    if "smf" in feeds:
        parts.append(clean_smf(spark, data_dir).select("series_id", F.lit("smf_smf").alias("target"), "date",
                                                      F.col("smf").alias("x")))
    if "generation" in feeds:
        gen = clean_generation(spark, data_dir)
        entries = F.array(*[F.struct(F.lit(f"gen_{c}").alias("target"), F.col(c).alias("x")) for c in GENERATION_COLUMNS])
        parts.append(gen.select("series_id", "date", F.inline(entries)).select("series_id", "target", "date", "x"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def driver_features(rows: pd.DataFrame) -> pd.DataFrame:
    """Calendar fields, the 17 features and the value 24 rows later (`y`) of one driver's history (`date`, `x`)."""
    rows = rows.sort_values("date", ignore_index=True)
    x = rows["x"].to_numpy(float)
    found = ar.calendar(rows["date"]) | {f"lag_{k}": ar.lag(x, k) for k in SERIES_LAGS}
    found |= {f"rolling_{name}": v for name, v in ar.rolling(x).items()}
    found |= ar.diffs(x, (1, 24)) | ar.ratios(x, ROLLING_WINDOWS) | {"y": ar.lag(x, -FORECAST_HORIZON)}
    return pd.concat([rows, pd.DataFrame(found)], axis=1)


def feature_schema(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> T.StructType:
    """Types of a feature table: keys and `date` as in df, whole calendar fields and flags, doubles."""
    whole = lambda c: c in CALENDAR[:3] or "spike" in c or "jump" in c or "above_mean" in c
    return T.StructType([df.schema[k] for k in [*keys, "date"]] + [
        T.StructField(c, T.IntegerType() if whole(c) else T.DoubleType()) for c in columns])


def driver_matrix(spark: SparkSession, data_dir: str, feeds=("load", "smf", "generation"), train: bool = True,
                  current: bool = False) -> DataFrame:
    """Long driver matrix: complete feature rows (and targets when training).

    The current value `x` is no feature; rows without it are left out only if `current` asks for that.
    """
    long = driver_series(spark, data_dir, feeds)
    columns = [*CALENDAR, "x", *SERIES_FEATURES, *(["y"] if train else [])]
    needed = [*(["x"] if current else []), *SERIES_FEATURES, *(["y"] if train else [])]

    def complete(rows: pd.DataFrame) -> pd.DataFrame:
        return driver_features(rows).dropna(subset=needed)[[*LONG_KEYS, "date", *columns]]

    return by_key(long, LONG_KEYS).groupBy(*LONG_KEYS).applyInPandas(complete, feature_schema(long, LONG_KEYS, columns))


def load_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    m = driver_matrix(spark, data_dir, ("load",), current=True)
    p = "cons_consumption"
    return m.select("series_id", "date", *CALENDAR, F.col("x").alias(p),
                    *[F.col(f).alias(f"{p}_{f}") for f in SERIES_FEATURES], F.col("y").alias(f"{p}_target"))


def generation_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generation matrix, long: one row per series, source column and hour with its 17 features and target."""
    return driver_matrix(spark, data_dir, ("generation",), current=True).select(
        "series_id", "target", "date", *CALENDAR, F.col("x").alias("value"), *SERIES_FEATURES, F.col("y").alias("target_value"))


# ---------------------------------------------------------------- price matrix

DRIVER_COLUMNS = ("smf_smf", "cons_consumption", *[f"gen_{c}" for c in GENERATION_COLUMNS])
JUMP_COLUMNS = ("smf_smf", "gen_naturalGas", "gen_wind", "gen_sun")
WEATHER_COLUMNS = tuple(f"weather_{v}" for v in WEATHER_VARIABLES)


def price_inputs(spark: SparkSession, data_dir: str, prices: DataFrame | None = None,
                 forecasts: DataFrame | None = None) -> DataFrame:
    """Clean prices with the series' weather, consumption, generation and smf at the same local hour.

    `prices` replaces the stored feed's clean prices (e.g. a streamed clean table); the exogenous
    feeds are then joined only where the given series need them.  `forecasts` (series_id, target, date,
    y_pred) fill hours without an observed driver value.
    """
    prices = clean_price(spark, data_dir) if prices is None else prices
    series = read_table(spark, data_dir, "market_series").select("series_id", clean_region("weather_region").alias("region"))
    weather = clean_weather(spark, data_dir).select("region", F.col("timestamp").alias("date"),
                                                    *[F.col(v).alias(f"weather_{v}") for v in WEATHER_VARIABLES])
    gen = clean_generation(spark, data_dir).select("series_id", "date", *[F.col(c).alias(f"gen_{c}") for c in GENERATION_COLUMNS])
    load = clean_load(spark, data_dir).select("series_id", "date", F.col("consumption").alias("cons_consumption"))
    smf = clean_smf(spark, data_dir).select("series_id", "date", F.col("smf").alias("smf_smf"))
    out = prices.join(series, "series_id", "left").join(weather, ["region", "date"], "left")
    for side in (smf, load, gen):
        out = out.join(side, ["series_id", "date"], "left")
    if forecasts is not None:
        filled = [F.max(F.when(F.col("target") == t, F.col("y_pred"))).alias(f"_{t}") for t in DRIVER_TARGETS]
        out = out.join(forecasts.groupBy("series_id", "date").agg(*filled), ["series_id", "date"], "left")
        out = out.withColumns({t: F.coalesce(t, f"_{t}") for t in DRIVER_TARGETS}).drop(*[f"_{t}" for t in DRIVER_TARGETS])
    return out.drop("region")


def own_price_features() -> list[str]:
    """Features of the price itself and the calendar, which every row of the matrix has."""
    base = CALENDAR + ["ptf_usd_ratio", "ptf_eur_ratio"] + [f"lag_{k}" for k in PRICE_LAGS]
    base += [f"rolling_{s}_{n}" for n in ROLLING_WINDOWS for s in ("mean", "std", "min", "max")]
    base += ["diff_1", "diff_24", "diff_168"]
    base += ["lag_24_clipped", "lag_168_clipped"] + [f"rolling_{s}_{n}_clipped" for n in ROLLING_WINDOWS for s in ("mean", "std")]
    base += ["spike_high", "spike_low", "spike_jump_24", "spike_jump_168"]
    base += ["ptf_ratio_24", "ptf_ratio_168", "ptf_above_mean_24", "ptf_above_mean_168", "ptf_zscore_24"]
    return base


def price_feature_columns() -> list[str]:
    """All features of the price model; those of weather and driver feeds can be missing on a row."""
    base = own_price_features()
    for c in WEATHER_COLUMNS:
        base += [c] + [f"{c}_lag_{k}" for k in (1, 24, 168)] + [f"{c}_rolling_mean_{n}" for n in ROLLING_WINDOWS]
    for c in DRIVER_COLUMNS:
        base += [c] + [f"{c}_lag_{k}" for k in (1, 24, 168)] + [f"{c}_rolling_{s}_{n}" for n in ROLLING_WINDOWS for s in ("mean", "std")]
    base += ["smf_diff_1", "smf_diff_24", "smf_diff_168", "smf_ratio_24", "smf_ratio_168", "smf_above_mean_24", "smf_above_mean_168"]
    base += [f"{c}_jump_{n}" for c in JUMP_COLUMNS for n in ROLLING_WINDOWS]
    return base


EXOGENOUS_COLUMNS = (*WEATHER_COLUMNS, *DRIVER_COLUMNS)


def price_features(rows: pd.DataFrame) -> pd.DataFrame:
    """All price features and the price 24 rows later (`target`) of one series' history.

    `rows` holds `price_inputs` and the clip bounds `q_low` and `q_high`.  Only rows with a full look-back of 336
    prices are returned.  Missing readings, and columns that a series never reports (e.g. no solar), stay missing in the
    features that need them: the trees send missing values one way.
    """
    rows = rows.sort_values("date", ignore_index=True)
    x, low, high = (rows[c].to_numpy(float) for c in ("ptf", "q_low", "q_high"))
    stats, previous = ar.rolling(x), ar.lag(x, 1)
    found = {"ptf": x} | ar.calendar(rows["date"])
    found |= {f"ptf_{c}_ratio": ar.ratio(x, rows[f"price{c}"].to_numpy(float)) for c in ("usd", "eur")}
    found |= {f"lag_{k}": ar.lag(x, k) for k in PRICE_LAGS} | {f"rolling_{name}": v for name, v in stats.items()}
    found |= ar.diffs(x, (1, 24, 168))
    clipped = np.where(x < low, low, np.where(x > high, high, x))
    found |= {f"lag_{k}_clipped": ar.lag(clipped, k) for k in (24, 168)}
    found |= {f"rolling_{name}_clipped": v for name, v in ar.rolling(clipped).items()}
    found |= {"spike_high": ar.flag(previous > high), "spike_low": ar.flag(previous < low)}
    found |= {f"spike_{name}": v for name, v in ar.jumps(x, stats, ROLLING_WINDOWS, 3.0).items()}
    found |= {f"ptf_{name}": v for name, v in (ar.ratios(x, ROLLING_WINDOWS) | ar.above_means(x, stats, ROLLING_WINDOWS)).items()}
    found["ptf_zscore_24"] = ar.ratio(previous - stats["mean_24"], stats["std_24"] + EPS)
    for column in EXOGENOUS_COLUMNS:
        v = rows[column].to_numpy(float)
        of = ar.rolling(v)
        found |= {column: v} | {f"{column}_lag_{k}": ar.lag(v, k) for k in (1, 24, 168)} | {f"{column}_rolling_{name}": s for name, s in of.items()}
        if column == "smf_smf":
            more = ar.diffs(v, (1, 24, 168)) | ar.ratios(v, ROLLING_WINDOWS) | ar.above_means(v, of, ROLLING_WINDOWS)
            found |= {f"smf_{name}": s for name, s in more.items()}
        if column in JUMP_COLUMNS:
            found |= {f"{column}_{name}": s for name, s in ar.jumps(v, of, ROLLING_WINDOWS, 2.5).items()}
    found["target"] = ar.lag(x, -FORECAST_HORIZON)
    names = ["ptf", *price_feature_columns(), "target"]
    out = pd.concat([rows[["series_id", "date"]], pd.DataFrame({name: found[name] for name in names})], axis=1)
    return out[~np.isnan(found[f"lag_{max(PRICE_LAGS)}"])]


def with_bounds(inputs: DataFrame, bounds: DataFrame) -> DataFrame:
    return inputs.join(bounds.select("series_id", "q_low", "q_high"), "series_id", "left")


def with_look_back(inputs: DataFrame, bounds: DataFrame, with_target: bool, latest: bool = False) -> DataFrame:
    """Price features of the rows with a full look-back, or only of each series' last one."""
    columns = ["ptf", *price_feature_columns(), *(["target"] if with_target else [])]

    def features(rows: pd.DataFrame) -> pd.DataFrame:
        found = price_features(rows)[["series_id", "date", *columns]]
        return found.tail(1) if latest else found.dropna(subset=["target"]) if with_target else found

    rows = by_key(with_bounds(inputs, bounds), ["series_id"])
    return rows.groupBy("series_id").applyInPandas(features, feature_schema(inputs, ["series_id"], columns))


def fitted_bounds(prices: DataFrame) -> DataFrame:
    """Clip bounds from each series' train and validation rows, so that test rows never shape their own features."""
    return quantile_bounds(fitting_rows(prices.select("series_id", "date", F.col("ptf").alias("x"))), ["series_id"], "x")


def look_back(prices: DataFrame) -> DataFrame:
    """Each series' last prices, as many as the features of its last one reach back."""
    newest = Window.partitionBy("series_id").orderBy(F.desc("date"))
    return prices.withColumn("_age", F.row_number().over(newest)).filter(F.col("_age") <= max(PRICE_LAGS) + 1).drop("_age")


def price_matrix(spark: SparkSession, data_dir: str, mode: str = "train", bounds: DataFrame | None = None,
                 forecasts: DataFrame | None = None) -> DataFrame:
    """Price feature matrix in mode `train` (features and target), `inference_backfill` or `inference_latest`.

    `bounds` are the clip bounds saved with a model, by default fitted anew; `forecasts` fill driver gaps.
    """
    if mode not in ("train", "inference_backfill", "inference_latest"):
        raise ValueError(f"unknown mode: {mode}")
    prices = look_back(clean_price(spark, data_dir)) if mode == "inference_latest" else None
    inputs = price_inputs(spark, data_dir, prices, forecasts)
    bounds = fitted_bounds(clean_price(spark, data_dir)) if bounds is None else bounds
    return with_look_back(inputs, bounds, with_target=mode == "train", latest=mode == "inference_latest")


def price_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_matrix(spark, data_dir, "train")


# ---------------------------------------------------------------- SQL of the results

def _driver_full(fn: str, n: int) -> str:
    w = f"OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)"
    return f"CASE WHEN count(x) {w} = {n} THEN {fn}(x) {w} END"


_DLAG = "lag(x, {k}) OVER (PARTITION BY series_id ORDER BY date)"

LOAD_FEATURE_MATRIX_SQL = "WITH" + LOCAL_OFFSETS_SQL + "," + CLEAN_LOAD_CTE + """,
f AS (
  SELECT series_id, date,
         CAST(hour(date) AS INT) AS hour, CAST(isodow(date) - 1 AS INT) AS day_of_week,
         CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS is_weekend,
         sin(2 * pi() * hour(date) / 24) AS hour_sin, cos(2 * pi() * hour(date) / 24) AS hour_cos,
         sin(2 * pi() * (isodow(date) - 1) / 7) AS dow_sin, cos(2 * pi() * (isodow(date) - 1) / 7) AS dow_cos,
         x AS cons_consumption,
""" + ",\n".join(f"         {_DLAG.format(k=k)} AS cons_consumption_lag_{k}" for k in SERIES_LAGS) + ",\n" + ",\n".join(
    f"         {_driver_full(fn, n)} AS cons_consumption_rolling_{s}_{n}"
    for n in ROLLING_WINDOWS for s, fn in (("mean", "avg"), ("std", "stddev_samp"), ("min", "min"), ("max", "max"))) + """,
         """ + _DLAG.format(k=1) + " - " + _DLAG.format(k=2) + """ AS cons_consumption_diff_1,
         """ + _DLAG.format(k=1) + " - " + _DLAG.format(k=25) + """ AS cons_consumption_diff_24,
         """ + _DLAG.format(k=1) + " / (" + _DLAG.format(k=25) + """ + 1e-6) AS cons_consumption_ratio_24,
         """ + _DLAG.format(k=1) + " / (" + _DLAG.format(k=169) + """ + 1e-6) AS cons_consumption_ratio_168,
         lead(x, 24) OVER (PARTITION BY series_id ORDER BY date) AS cons_consumption_target
  FROM (SELECT series_id, date, consumption AS x FROM clean_load)
)
SELECT * FROM f WHERE COLUMNS(*) IS NOT NULL"""
