"""Refresh forecasts, signals, settlement and evaluation as new clean price hours stream in.

Each micro-batch of raw price rows:

1. is merged into the clean price table (see `clean_feed`);
2. gives the set of touched series; only their clean history is re-featured,
   and each one's latest complete feature row is scored with its series model;
3. upserts those predictions into the prediction store (only the touched
   forecast days are rewritten);
4. rewrites the signal and settlement snapshots from the store (both cover only
   each series' latest forecast day, so they stay small);
5. upserts the evaluation rows whose prediction or actual changed in this batch.

Every step is a keyed merge that is idempotent, and `created_at` is the
batch's greatest arrival time, so a batch replayed after a failure writes
the same rows again.  Models are fitted once from the stored tables when
the stream starts, or loaded from a saved model table.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.operators import history as hist
from hourcast.operators import models as md
from hourcast.operators.boosting import TreeParams
from hourcast.operators.clean import keep_best, series_offsets
from hourcast.operators.evaluation import evaluate
from hourcast.plans import signals as signal_jobs
from hourcast.plans.matrices import price_feature_columns, price_inputs, with_look_back
from hourcast.plans.models import price_models
from hourcast.plans.monitoring import DEFAULT_CLOCK, EVALUATION_COLUMNS
from hourcast.session import checkpoint_dir, materialize
from hourcast.sources import store
from hourcast.sources.registry import SavedModels
from hourcast.sources.tables import read_table, stream_source, table_path
from hourcast.streaming import clean_feed

EVALUATION_KEY = ["series_id", "forecast_time", "model_version", "prediction_type"]


# Hours of history that the latest feature row can reach: 336 rows of look-back, with room for missing hours.
LOOK_BACK_HOURS = 2 * 336


def latest_feature_rows(spark: SparkSession, data_dir: str, prices: DataFrame, bounds: DataFrame) -> DataFrame:
    """Each given series' latest price feature row, built from the last of the given clean prices."""
    newest = prices.groupBy("series_id").agg(F.max("date").alias("_newest"))
    recent = prices.join(newest, "series_id").filter(
        F.col("date") >= F.timestamp_add("HOUR", F.lit(-LOOK_BACK_HOURS), F.col("_newest"))).drop("_newest")
    return with_look_back(price_inputs(spark, data_dir, recent), bounds, with_target=False, latest=True)


def _upsert_evaluations(spark: SparkSession, rows: DataFrame, path: str) -> None:
    part = "forecast_date"

    def merge(existing, new):
        both = new.drop(part) if existing is None else existing.drop(part).unionByName(new.drop(part))
        payload = [c for c in EVALUATION_COLUMNS if c not in EVALUATION_KEY]
        best = keep_best(both, EVALUATION_KEY, ["evaluation_created_at", "created_at", "run_id", "y_pred"], payload)
        return best.select(*EVALUATION_COLUMNS).withColumn(part, F.to_date("forecast_time"))

    store.upsert_partitions(spark, rows.withColumn(part, F.to_date("forecast_time")), path, merge, part)


def refresh_batch(spark: SparkSession, data_dir: str, batch: DataFrame, offsets: DataFrame, saved: SavedModels,
                  work: str, run_id: str) -> None:
    """Apply one batch of raw price rows to the clean table, forecasts, signals, settlement and evaluation."""
    candidates = clean_feed.batch_candidates(batch, offsets).persist()
    newest_arrival = batch.agg(F.max("fetched_at")).first()[0]
    if newest_arrival is None:
        candidates.unpersist()
        return
    clean_feed.merge_into_clean(spark, candidates, f"{work}/clean")
    touched = candidates.select("series_id").distinct()
    prices = clean_feed.read_clean(spark, f"{work}/clean").join(touched, "series_id", "left_semi")
    feats = price_feature_columns()
    latest = latest_feature_rows(spark, data_dir, prices, saved.bounds).select("series_id", "date", *feats)
    clock = newest_arrival.replace(tzinfo=None) if isinstance(newest_arrival, dt.datetime) else newest_arrival
    # Computed once: these forecasts and the evaluation below are each read several times.
    rows = materialize(hist.stamp_predictions(
        md.score_models(latest, saved.models, ["series_id"]), keys=["series_id"], time="date", prediction="y_pred",
        prediction_type="latest", model_version=saved.version, run_id=run_id, created_at=clock))
    hist.upsert_store(spark, rows, f"{work}/predictions")
    history = hist.read_store(spark, f"{work}/predictions")
    store.replace_table(signal_jobs.signals(spark, data_dir, history=history), f"{work}/signals")
    store.replace_table(signal_jobs.settlement(spark, data_dir, history=history,
                                                 prices=clean_feed.read_clean(spark, f"{work}/clean")), f"{work}/settlement")
    changed_hours = candidates.select("series_id", F.col("date").alias("forecast_time"))
    affected = history.join(changed_hours, ["series_id", "forecast_time"], "left_semi").unionByName(
        hist.conform_history(rows))
    actuals = prices.select("series_id", F.col("date").alias("forecast_time"), F.col("ptf").alias("y_true"))
    evaluated = materialize(evaluate(hist.stored_predictions(affected), actuals, ["series_id"], clock).select(*EVALUATION_COLUMNS))
    _upsert_evaluations(spark, evaluated, f"{work}/evaluation")
    candidates.unpersist()


def start_forecast_stream(spark: SparkSession, data_dir: str, source_dir: str, work: str, glob: str = "*.parquet",
                          params: TreeParams = TreeParams(), clock: dt.datetime = DEFAULT_CLOCK, run_id: str = "stream",
                          files_per_batch: int | None = None, available_now: bool = True, saved: SavedModels | None = None):
    """Start the refresh stream over raw price files under `source_dir`; outputs go under `work`."""
    saved = saved or price_models(spark, data_dir, params, clock)
    offsets = series_offsets(read_table(spark, data_dir, "market_series"), read_table(spark, data_dir, "zones"))
    schema = spark.read.option("pathGlobFilter", glob).parquet(source_dir).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        refresh_batch(spark, data_dir, batch, offsets, saved, work, run_id)

    writer = reader.parquet(source_dir).writeStream.foreachBatch(each_batch).option(
        "checkpointLocation", f"{work}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_forecast(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the refresh stream over the stored raw price feed, seeded with the stored prediction history.

    Returns the prediction store after the stream; signals, settlement and
    evaluation are written beside it.  Outputs go to `work_dir`, by default a
    new folder under the cluster's shared `spark.checkpoint.dir`.
    """
    base = work_dir or checkpoint_dir(spark)
    if base is None:
        raise ValueError("set spark.checkpoint.dir (a shared folder) or pass work_dir")
    work = f"{base.rstrip('/')}/stream_forecast/{uuid.uuid4().hex}"
    hist.upsert_store(spark, read_table(spark, data_dir, "prediction_history"), f"{work}/predictions")
    folder, files = stream_source(spark, table_path(data_dir, "price_feed"))
    query = start_forecast_stream(spark, data_dir, folder, work, glob=files)
    query.awaitTermination()
    return hist.read_store(spark, f"{work}/predictions")
