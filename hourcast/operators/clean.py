"""Cleaning raw feeds: local time, typing, deduplication and reshaping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.functions.columns import is_valid_number, local_wall_clock, nan_to_null

WEATHER_VARIABLES = (
    "temperature_2m",
    "relative_humidity_2m",
    "precipitation",
    "cloud_cover",
    "wind_speed_10m",
    "shortwave_radiation",
)

# Generation source columns as the feed names them (case kept).
GENERATION_SOURCES = ("naturalGas", "wind", "sun", "biomass", "hydro", "lignite")


def series_offsets(market_series: DataFrame, zones: DataFrame) -> DataFrame:
    """(series_id, zone_code, utc_offset_minutes) for every series.

    `zones` is a fixed reference list of bidding zones, so it is broadcast.
    """
    return market_series.select("series_id", "zone_code").join(
        F.broadcast(zones.select("zone_code", "utc_offset_minutes")), "zone_code"
    )


def with_local_time(feed: DataFrame, offsets: DataFrame, time_col: str = "date", out: str = "date") -> DataFrame:
    """Replace an instant column by the series' local wall clock (`timestamp_ntz`).

    The offsets, two numbers for the thousands of hours of a series, are broadcast: Spark overestimates the size of that
    joined table and would shuffle the raw feed instead, repeated rows included.
    """
    joined = feed.join(F.broadcast(offsets.select("series_id", "utc_offset_minutes")), "series_id")
    return joined.withColumn(out, local_wall_clock(F.col(time_col), F.col("utc_offset_minutes"))).drop(
        "utc_offset_minutes"
    )


def keep_best(
    df: DataFrame,
    keys: Sequence[str],
    rank: Sequence[Column | str],
    payload: Sequence[str],
    *,
    name: str = "best",
) -> DataFrame:
    """One whole row per key: the row with the greatest `rank` tuple (NULL ranks lowest).

    Written as `max(struct(rank..., payload...))`, an aggregate with a map-side
    partial phase: duplicates collapse before the shuffle, and a hot key is
    reduced on every map task instead of being collected into one.  A payload
    column that ranks is held once, so that no value is sorted and sent twice.
    """
    ranked = {r: f"_r{i}" for i, r in enumerate(rank) if isinstance(r, str)}
    fields = [(F.col(r) if isinstance(r, str) else r).alias(f"_r{i}") for i, r in enumerate(rank)]
    fields += [F.col(p).alias(p) for p in payload if p not in ranked]
    best = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias(name))
    return best.select(*keys, *[F.col(f"{name}.{ranked.get(p, p)}").alias(p) for p in payload])


def count_non_null(cols: Sequence[str]) -> Column:
    total = F.lit(0)
    for c in cols:
        total = total + F.col(c).isNotNull().cast("int")
    return total


def clean_region(c: str | Column = "region") -> Column:
    """Region names match after trimming and lower-casing."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(c))


def valid_rows(df: DataFrame, time_col: str, value_col: str) -> DataFrame:
    """Drop rows whose time or main value is NULL or NaN."""
    return df.filter(F.col(time_col).isNotNull() & is_valid_number(value_col))


def nan_columns_to_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.withColumns({c: nan_to_null(c) for c in cols})


def time_from_hour_text(df: DataFrame, keys: Sequence[str], date_col: str, hour_col: str) -> DataFrame:
    """Build hourly times from a day column plus an hour-of-day text column.

    Per key: when any row already carries a time of day, dates stay. Otherwise
    the trimmed hour text read as an integer is added (unreadable adds 0), and
    1 hour is subtracted when every readable hour of the key lies in 1..24.
    What is known of a key, one short row, is broadcast, so that the feed itself isn't shuffled.
    """
    hour = F.trim(F.col(hour_col)).try_cast("int")
    d = F.col(date_col)
    has_clock = (F.hour(d) != 0) | (F.minute(d) != 0) | (F.second(d) != 0)
    staged = df.withColumn("_hour", hour).withColumn("_clock", has_clock)
    stats = staged.groupBy(*keys).agg(
        F.max(F.col("_clock").cast("int")).alias("_any_clock"),
        F.min("_hour").alias("_hmin"),
        F.max("_hour").alias("_hmax"),
    )
    one_based = F.col("_hmin").isNotNull() & (F.col("_hmin") >= 1) & (F.col("_hmax") <= 24)
    shift = F.coalesce(F.col("_hour"), F.lit(0)) - F.when(one_based, 1).otherwise(0)
    out = staged.join(F.broadcast(stats), list(keys)).withColumn(
        date_col,
        F.when(F.col("_any_clock") == 1, d).otherwise(F.timestamp_add("HOUR", shift, F.to_timestamp_ntz(F.to_date(d)))),
    )
    return out.drop("_hour", "_clock", "_any_clock", "_hmin", "_hmax")


def time_from_clock_text(df: DataFrame, keys: Sequence[str], date_col: str, time_col: str) -> DataFrame:
    """Build hourly times from a day column plus clock text (`H:MM`, `HH:MM`, optional `:SS`).

    Per key: when any row already carries a time of day, dates stay. Otherwise
    the date's midnight plus the parsed clock; NULL or unreadable text keeps midnight.
    """
    d = F.col(date_col)
    text = F.trim(F.col(time_col))
    # Text without seconds gets none to read: each failed cast would raise an exception inside Spark, which takes long.
    part = lambda n: F.nullif(F.split_part(text, F.lit(":"), F.lit(n)), F.lit("")).try_cast("long")
    seconds = part(1) * 3600 + part(2) * 60 + F.coalesce(part(3), F.lit(0))
    has_clock = (F.hour(d) != 0) | (F.minute(d) != 0) | (F.second(d) != 0)
    # The text is read once, below the join: Spark would repeat an expression above it in each place that uses the date.
    clock = F.when(text.rlike(r"^([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?$"), seconds).otherwise(0)
    staged = df.withColumn("_clock", has_clock).withColumn("_seconds", clock)
    stats = staged.groupBy(*keys).agg(F.max(F.col("_clock").cast("int")).alias("_any_clock"))
    built = F.timestamp_add("SECOND", F.col("_seconds"), F.to_timestamp_ntz(F.to_date(d)))
    out = staged.join(F.broadcast(stats), list(keys)).withColumn(date_col, F.when(F.col("_any_clock") == 1, d).otherwise(built))
    return out.drop("_clock", "_any_clock", "_seconds")


def pivot_wide(df: DataFrame, keys: Sequence[str], time_col: str, pivot_col: str, values: Sequence[str],
               pivot_values: Sequence[str]) -> DataFrame:
    """Long to wide: one column `{value}_{pivot}` per value column and pivot value; absent pairs are NULL.

    The pivot values are passed in, so Spark does not run a distinct job to find them.
    """
    wide = df.groupBy(*keys, time_col).pivot(pivot_col, list(pivot_values)).agg(
        *[F.first(v, ignorenulls=True).alias(v) for v in values]
    )
    renames = {}
    for p in pivot_values:
        for v in values:
            src = f"{p}_{v}" if len(values) > 1 else p
            renames[src] = f"{v}_{p}"
    return wide.withColumnsRenamed(renames)
