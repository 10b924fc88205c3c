"""Summary documents: one nested JSON object per series about its signals, settlement and forecast errors.

Each job writes the full table and its documents side by side, for readers that want one
object instead of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.operators import settlement as st
from hourcast.operators import signals as sg
from hourcast.operators.evaluation import metric_aggs
from hourcast.plans import monitoring, signals
from hourcast.sources import store
from hourcast.sources.registry import new_folder
from hourcast.sources.sinks import write_summary

KEYS = ["series_id"]


def nested(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """All other columns of a one-row-per-key table as one object."""
    return df.select(*keys, F.struct(*[c for c in df.columns if c not in keys]).alias(name))


def ranked_lists(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """A table of short ranked lists (`list`, `rank`, ...) as an object that holds each list in order."""
    entry = F.struct("rank", *[c for c in df.columns if c not in (*keys, "list", "rank")])
    lists = df.groupBy(*keys, "list").agg(F.array_sort(F.collect_list(entry)).alias("_rows"))
    return lists.groupBy(*keys).agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("list", "_rows")))).alias(name))


def counts(column: str, values: Sequence[str]) -> Column:
    """How often each value occurs, as an object with all of them."""
    return F.map_from_arrays(F.array(*map(F.lit, values)), F.array(*[F.count_if(F.col(column) == v) for v in values]))


def signal_documents(table: DataFrame) -> DataFrame:
    totals = table.groupBy(*KEYS).agg(
        F.min("forecast_time").alias("first_hour"), F.max("forecast_time").alias("last_hour"), F.count("*").alias("hours"),
        F.struct(F.avg("y_pred").alias("mean"), F.min("y_pred").alias("min"), F.max("y_pred").alias("max")).alias("prediction"),
        counts("decision_signal", sg.SIGNALS).alias("signals"), counts("risk_label", sg.RISK_LABELS).alias("risks"))
    return totals.join(ranked_lists(sg.top_hours(table, KEYS), KEYS, "top_hours"), KEYS, "left")


def settlement_documents(table: DataFrame) -> DataFrame:
    return nested(st.backtest_summary(table, KEYS), KEYS, "totals").join(
        ranked_lists(st.best_worst(table, KEYS), KEYS, "hours"), KEYS, "left")


def evaluation_documents(table: DataFrame) -> DataFrame:
    """Errors per series, over all forecasts and by model version and run type."""
    known = table.filter("actual_available")
    metrics = metric_aggs(F.col("abs_error"), F.col("squared_error"), F.col("ape"))
    groups = known.groupBy(*KEYS, "model_version", "prediction_type").agg(*metrics)
    entry = F.struct(*[c for c in groups.columns if c not in KEYS])
    return nested(known.groupBy(*KEYS).agg(*metrics), KEYS, "overall").join(
        groups.groupBy(*KEYS).agg(F.array_sort(F.collect_list(entry)).alias("models")), KEYS)


#: Name of each document: the job whose table it is about, and how it is built.
DOCUMENTS = {
    "signals": (signals.decision_signals, signal_documents),
    "settlement": (signals.settlement_backtest, settlement_documents),
    "evaluation": (monitoring.evaluate_forecasts, evaluation_documents),
}


def publish_summaries(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write each table to `{folder}/{name}` and its documents to `{folder}/{name}-documents`, by default in a new folder.

    Returns every document as JSON text, by its name and series.
    """
    folder = folder or new_folder(spark, "summaries")
    out = []
    for name, (job, document) in DOCUMENTS.items():
        store.replace_table(job(spark, data_dir), f"{folder}/{name}")
        documents = document(store.read_table_parts(spark, f"{folder}/{name}"))
        write_summary(documents, f"{folder}/{name}-documents")
        out.append(documents.select(F.lit(name).alias("document"), "series_id", F.to_json(F.struct(*documents.columns)).alias("body")))
    return out[0].unionByName(out[1]).unionByName(out[2])
