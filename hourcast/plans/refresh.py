"""Replace the clean tables as a whole, and report what cleaning did to each series."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.functions.columns import is_valid_number
from hourcast.operators import quality
from hourcast.operators.clean import GENERATION_SOURCES, WEATHER_VARIABLES, clean_region
from hourcast.plans import feeds
from hourcast.sources import store
from hourcast.sources.registry import new_folder
from hourcast.sources.tables import read_table


@dataclass(frozen=True)
class Feed:
    """How one raw feed is cleaned: its table, job, the columns it needs and the value a row must have."""

    table: str
    clean: Callable[[SparkSession, str], DataFrame]
    columns: tuple[str, ...]
    value: str | None
    key: str = "series_id"
    time: str = "date"


FEEDS = {
    "price": Feed("price_feed", feeds.clean_price_feed, ("series_id", "date", "price", "priceusd", "priceeur", "row_id"), "price"),
    "smf": Feed("smf_feed", feeds.clean_smf_feed, ("series_id", "date", "systemMarginalPrice"), "systemMarginalPrice"),
    "load": Feed("load_feed", feeds.clean_load_feed, ("series_id", "date", "time", "consumption"), "consumption"),
    "generation": Feed("generation_feed", feeds.clean_generation_feed,
                       ("series_id", "date", "hour", "total", *GENERATION_SOURCES), "total"),
    "weather": Feed("weather_feed", feeds.clean_weather_feed, ("region", "timestamp", *WEATHER_VARIABLES), None, "region", "timestamp"),
}


def require_columns(raw: DataFrame, name: str, columns: tuple[str, ...]) -> None:
    missing = [c for c in columns if c not in raw.columns]
    if missing:
        raise ValueError(f"{name} lacks {', '.join(missing)}")


def _raw_counts(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Raw rows of each key, and those that cleaning drops because a time or value is missing."""
    raw = read_table(spark, data_dir, feed.table)
    key = clean_region("region") if feed.key == "region" else F.col(feed.key)
    usable: Column = key.isNotNull() & F.col(feed.time).isNotNull()
    if feed.value:
        usable = usable & is_valid_number(feed.value)
    return raw.groupBy(key.alias("key")).agg(F.count("*").alias("raw_rows"), F.count_if(~usable).alias("dropped_rows"))


def refresh_clean_tables(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Clean all five feeds into `{folder}/{feed}` with their missing hours in `{folder}/{feed}_missing`.

    Returns a row per feed and series (weather: region): raw rows, rows dropped for a missing time or value, surplus
    rows that lost to another row of their hour, clean rows, their first and last time and the hours missing between.
    All feeds are checked first; one without a required column is an error that names it.
    """
    folder = folder or new_folder(spark, "clean")
    for feed in FEEDS.values():
        require_columns(read_table(spark, data_dir, feed.table), feed.table, feed.columns)
    reports = []
    for name, feed in FEEDS.items():
        store.replace_table(feed.clean(spark, data_dir), f"{folder}/{name}")
        clean = store.read_table_parts(spark, f"{folder}/{name}")
        times = clean.select(feed.key, F.col(feed.time).alias("date"))
        store.replace_table(quality.missing_hours(times, [feed.key]), f"{folder}/{name}_missing")
        span = times.groupBy(F.col(feed.key).alias("_key")).agg(
            F.count("*").alias("clean_rows"), F.min("date").alias("first_time"), F.max("date").alias("last_time"),
            F.countDistinct(F.date_trunc("hour", "date")).alias("_hours"))
        report = _raw_counts(spark, data_dir, feed).join(span, F.col("key").eqNullSafe(F.col("_key")), "left")
        key = F.col("key")
        rows = F.coalesce("clean_rows", F.lit(0))
        steps = F.timestamp_diff("HOUR", F.col("first_time"), F.col("last_time")) + 1
        reports.append(report.select(
            F.lit(name).alias("feed"), (F.lit(None) if feed.key == "region" else key).cast("long").alias("series_id"),
            (key if feed.key == "region" else F.lit(None)).cast("string").alias("region"), "raw_rows", "dropped_rows",
            (F.col("raw_rows") - F.col("dropped_rows") - rows).alias("surplus_rows"), rows.alias("clean_rows"),
            "first_time", "last_time", F.coalesce(steps - F.col("_hours"), F.lit(0)).cast("long").alias("missing_hours")))
    out = reports[0]
    for report in reports[1:]:
        out = out.unionByName(report)
    return out
