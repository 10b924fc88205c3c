"""The prediction history: stamping, conforming, merging and selecting stored forecasts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourcast.operators.clean import keep_best
from hourcast.sources import store

HISTORY_SCHEMA = T.StructType([
    T.StructField("series_id", T.LongType()),
    T.StructField("forecast_time", T.TimestampNTZType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("prediction_type", T.StringType()),
    T.StructField("feature_time", T.TimestampNTZType()),
    T.StructField("y_pred", T.DoubleType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("lag_24", T.DoubleType()),
    T.StructField("lag_168", T.DoubleType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("day_of_week", T.IntegerType()),
    T.StructField("is_weekend", T.IntegerType()),
])
HISTORY_COLUMNS = [f.name for f in HISTORY_SCHEMA.fields]
HISTORY_KEY = ["series_id", "forecast_time", "model_version", "prediction_type"]
PREDICTION_TYPES = ("latest", "backfill_auto", "backfill_range", "backfill_full")


def conform_history(df: DataFrame, schema: T.StructType = HISTORY_SCHEMA) -> DataFrame:
    """Columns of the store schema in order: missing ones NULL, extras dropped, values cast leniently."""
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name).try_cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])


def stamp_predictions(scored: DataFrame, *, keys: Sequence[str], time: str, prediction: str, prediction_type: str,
                      model_version: str, run_id: str, created_at: dt.datetime, horizon_hours: int = 24,
                      carry: Sequence[str] = ("lag_24", "lag_168")) -> DataFrame:
    """Turn scored feature rows into history rows: feature and forecast time, labels and the run clock."""
    t = F.col(time)
    cols = [*[F.col(k) for k in keys],
            F.timestamp_add("HOUR", F.lit(horizon_hours), t).alias("forecast_time"),
            F.lit(model_version).alias("model_version"),
            F.lit(prediction_type).alias("prediction_type"),
            t.alias("feature_time"),
            F.col(prediction).cast("double").alias("y_pred"),
            F.lit(run_id).alias("run_id"),
            F.lit(created_at.replace(microsecond=0)).cast("timestamp_ntz").alias("created_at")]
    cols += [F.col(c) if c in scored.columns else F.lit(None).cast("double").alias(c) for c in carry]
    cols += [F.hour(t).alias("hour"), F.weekday(t).alias("day_of_week"),
             F.when(F.weekday(t) >= 5, 1).otherwise(0).alias("is_weekend")]
    return scored.select(*cols)


def valid_for_store(df: DataFrame, require_prediction: bool = True) -> DataFrame:
    cond = F.col("forecast_time").isNotNull() & F.col("model_version").isNotNull() & F.col("prediction_type").isNotNull()
    if require_prediction:
        cond = cond & F.col("y_pred").isNotNull()
    return df.filter(cond)


def newest_per_key(df: DataFrame, key: Sequence[str] = HISTORY_KEY) -> DataFrame:
    """Per store key the row with the latest created_at, then greatest run_id, then greatest y_pred.

    Rows still tied are told apart by their remaining columns, so the choice
    never depends on input order.
    """
    payload = [c for c in df.columns if c not in key]
    first = ["created_at", "run_id", "y_pred"]
    rank = [c for c in first if c in payload] + [c for c in HISTORY_COLUMNS if c in payload and c not in first]
    rank += [c for c in payload if c not in rank]
    return keep_best(df, key, rank, payload).select(*df.columns)


def merge_predictions(store: DataFrame, batch: DataFrame) -> DataFrame:
    """Union a batch into the store and keep the newest row per key.

    The merge is associative and idempotent: any split of the input into
    batches, and merging one batch twice, give the same store.
    """
    both = conform_history(store).unionByName(conform_history(batch))
    return newest_per_key(valid_for_store(both))


def stored_predictions(history: DataFrame) -> DataFrame:
    """Rows usable for evaluation: forecast time, prediction and creation time present; newest per key."""
    usable = history.filter(
        F.col("forecast_time").isNotNull() & F.col("y_pred").isNotNull() & F.col("created_at").isNotNull()
    )
    return newest_per_key(usable)


def filter_predictions(history: DataFrame, model_version: str | None = None, prediction_type: str | None = None,
                       drop_duplicates: bool = True) -> DataFrame:
    """Rows with a forecast time, prediction and creation time, optionally of one version and type;
    with `drop_duplicates`, the newest row per store key."""
    rows = history.filter(F.col("forecast_time").isNotNull() & F.col("y_pred").isNotNull() & F.col("created_at").isNotNull())
    if model_version is not None:
        rows = rows.filter(F.col("model_version") == model_version)
    if prediction_type is not None:
        rows = rows.filter(F.col("prediction_type") == prediction_type)
    return newest_per_key(rows) if drop_duplicates else rows


def latest_per_hour(history: DataFrame, keys: Sequence[str] = ("series_id",), time: str = "forecast_time") -> DataFrame:
    """Newest prediction per forecast hour across versions and run types (ties: version, type, run, value)."""
    rows = history.filter(F.col(time).isNotNull())
    payload = ["y_pred", "model_version", "prediction_type", "run_id", "created_at"]
    return keep_best(rows, [*keys, time], ["created_at", "model_version", "prediction_type", "run_id", "y_pred"], payload)


def latest_run(history: DataFrame, keys: Sequence[str] = ("series_id",)) -> DataFrame:
    """Every row at each key's greatest created_at (repeated rows kept)."""
    newest = F.max("created_at").over(Window.partitionBy(*keys))
    return history.withColumn("_newest", newest).filter(F.col("created_at") == F.col("_newest")).drop("_newest")


def unscored(features: DataFrame, history: DataFrame, model_version: str, keys: Sequence[str] = ("series_id",),
             time: str = "date", horizon_hours: int = 24) -> DataFrame:
    """Feature rows whose time plus the horizon has no stored prediction of this version, of any type."""
    stored = history.filter((F.col("model_version") == model_version) & F.col("forecast_time").isNotNull()).select(
        *keys, F.col("forecast_time").alias("_ft")).distinct()
    probe = features.withColumn("_ft", F.timestamp_add("HOUR", F.lit(horizon_hours), F.col(time)))
    return probe.join(stored, [*keys, "_ft"], "left_anti").drop("_ft")


STORE_PARTITION = "forecast_date"


def upsert_store(spark, batch: DataFrame, store_path: str) -> None:
    """Merge a prediction batch into the history store; only the forecast days that it touches are read and rewritten."""
    rows = valid_for_store(conform_history(batch)).withColumn(STORE_PARTITION, F.to_date("forecast_time"))

    def merge(existing, new):
        stored = existing.drop(STORE_PARTITION) if existing is not None else new.limit(0).drop(STORE_PARTITION)
        return merge_predictions(stored, new.drop(STORE_PARTITION)).withColumn(STORE_PARTITION, F.to_date("forecast_time"))

    store.upsert_partitions(spark, rows, store_path, merge, STORE_PARTITION)


def read_store(spark, store_path: str) -> DataFrame:
    return store.read_table_parts(spark, store_path).select(*HISTORY_COLUMNS)
