"""Clean hourly series from the raw feeds.

Raw feeds carry instants; a series' local wall clock is the instant plus its
zone's offset.  Cleaning keeps one row per (series, local hour):

* price: the largest valid price, then the greatest `row_id` (a downward
  revision is ignored; `price_newest_revision` keeps the newest arrival instead)
* smf, consumption: the largest valid value
* generation: the whole row with the largest total
* weather: per (region, hour) the row with the most non-null variables
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.functions.columns import is_valid_number, nan_to_null
from hourcast.operators.clean import (
    GENERATION_SOURCES,
    WEATHER_VARIABLES,
    clean_region,
    count_non_null,
    keep_best,
    series_offsets,
    time_from_clock_text,
    time_from_hour_text,
    with_local_time,
)
from hourcast.sources.tables import read_table

PRICE_COLUMNS = ["series_id", "date", "ptf", "priceusd", "priceeur"]


def offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_offsets(read_table(spark, data_dir, "market_series"), read_table(spark, data_dir, "zones"))


def _localized(spark: SparkSession, data_dir: str, table: str, by_series: bool, span: tuple | None = None) -> DataFrame:
    """A feed at local time.  `span` (first and last local day) bounds the scan; a day more on each side covers all offsets."""
    raw = read_table(spark, data_dir, table)
    if span is not None:
        first, last = (dt.datetime.combine(day, dt.time(), dt.timezone.utc) + dt.timedelta(days=by) for day, by in zip(span, (-1, 2)))
        raw = raw.filter(F.col("date").between(F.lit(first), F.lit(last)))
    feed = with_local_time(raw, offsets(spark, data_dir))
    # Hash-partitioning by series alone satisfies both the (series, hour) dedupe
    # and a later per-series window, so the feed is shuffled once.
    return feed.repartition("series_id") if by_series else feed


def clean_price(spark: SparkSession, data_dir: str, by_series: bool = False, span: tuple | None = None) -> DataFrame:
    """One price per (series_id, local hour): largest valid price, then greatest row_id."""
    feed = _localized(spark, data_dir, "price_feed", by_series, span)
    feed = feed.filter(F.col("date").isNotNull() & is_valid_number("price")).select(
        "series_id",
        "date",
        F.col("price").alias("ptf"),
        "row_id",
        nan_to_null("priceusd").alias("priceusd"),
        nan_to_null("priceeur").alias("priceeur"),
    )
    return keep_best(feed, ["series_id", "date"], ["ptf", "row_id"], ["ptf", "priceusd", "priceeur"])


def clean_smf(spark: SparkSession, data_dir: str, by_series: bool = False, span: tuple | None = None) -> DataFrame:
    """One system marginal price per (series_id, local hour): the largest valid value."""
    feed = _localized(spark, data_dir, "smf_feed", by_series, span)
    feed = feed.filter(F.col("date").isNotNull() & is_valid_number("systemMarginalPrice"))
    return feed.groupBy("series_id", "date").agg(F.max("systemMarginalPrice").alias("smf"))


def clean_load(spark: SparkSession, data_dir: str, by_series: bool = False) -> DataFrame:
    """One consumption value per (series_id, hour), hours built from day plus clock text."""
    feed = _localized(spark, data_dir, "load_feed", by_series)
    # Whether a series' days carry a time of day is judged on all of its rows, also those without a value.
    feed = time_from_clock_text(feed, ["series_id"], "date", "time")
    feed = feed.filter(F.col("date").isNotNull() & is_valid_number("consumption"))
    return feed.groupBy("series_id", "date").agg(F.max("consumption").alias("consumption"))


def clean_generation(spark: SparkSession, data_dir: str, by_series: bool = False, span: tuple | None = None) -> DataFrame:
    """One generation row per (series_id, hour): the whole row with the largest total.

    How a series writes its hours is judged on all of its rows, whatever `span` (first and last day) asks for.
    """
    feed = _localized(spark, data_dir, "generation_feed", by_series)
    feed = time_from_hour_text(feed, ["series_id"], "date", "hour")
    feed = feed.filter(F.col("date").isNotNull() & is_valid_number("total"))
    if span is not None:
        feed = feed.filter(F.to_date("date").between(*span))
    feed = feed.select(
        "series_id", "date", F.col("total").alias("generation"), *[nan_to_null(c).alias(c) for c in GENERATION_SOURCES]
    )
    return keep_best(
        feed, ["series_id", "date"], ["generation", *GENERATION_SOURCES], ["generation", *GENERATION_SOURCES]
    )


def clean_weather(spark: SparkSession, data_dir: str, by_region: bool = False) -> DataFrame:
    """One weather row per (region, hour): the most complete of the repeated rows."""
    feed = read_table(spark, data_dir, "weather_feed").select(
        clean_region("region").alias("region"), "timestamp", *[nan_to_null(v).alias(v) for v in WEATHER_VARIABLES]
    )
    feed = feed.filter(F.col("region").isNotNull() & F.col("timestamp").isNotNull())
    if by_region:
        feed = feed.repartition("region")
    feed = feed.withColumn("_filled", count_non_null(WEATHER_VARIABLES))
    return keep_best(feed, ["region", "timestamp"], ["_filled", *WEATHER_VARIABLES], list(WEATHER_VARIABLES))


def market_table(spark: SparkSession, data_dir: str, by_series: bool = False) -> DataFrame:
    """Hours present in both clean price and clean smf, per series."""
    return clean_price(spark, data_dir, by_series).join(clean_smf(spark, data_dir, by_series), ["series_id", "date"])


def newest_price_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (series_id, local hour) the latest arrival (fetched_at, then row_id); its price may be NULL."""
    feed = _localized(spark, data_dir, "price_feed", False).filter(F.col("date").isNotNull())
    feed = feed.select(
        "series_id",
        "date",
        "fetched_at",
        "row_id",
        nan_to_null("price").alias("ptf"),
        nan_to_null("priceusd").alias("priceusd"),
        nan_to_null("priceeur").alias("priceeur"),
    )
    return keep_best(feed, ["series_id", "date"], ["fetched_at", "row_id"], ["ptf", "priceusd", "priceeur", "row_id"])


# ---------------------------------------------------------------- jobs

def clean_price_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_price(spark, data_dir).select(*PRICE_COLUMNS)


def clean_smf_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_smf(spark, data_dir)


def clean_load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_load(spark, data_dir)


def clean_generation_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_generation(spark, data_dir)


def clean_weather_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_weather(spark, data_dir)


def build_market_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_table(spark, data_dir).select(*PRICE_COLUMNS, "smf")


def price_newest_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    return newest_price_revision(spark, data_dir).select(*PRICE_COLUMNS, "row_id")


def weather_wide(spark: SparkSession, data_dir: str, zone_code: str | None = None) -> DataFrame:
    """Clean weather pivoted to one row per hour, one column `{variable}_{region}` per region of a zone.

    With no zone given, all regions of the series table are pivoted.  The region
    list is read from `market_series` (one small distinct), so the pivot does not
    scan the weather data to find its columns.
    """
    from hourcast.operators.clean import pivot_wide

    series = read_table(spark, data_dir, "market_series")
    if zone_code is not None:
        series = series.filter(F.col("zone_code") == zone_code)
    regions = sorted(
        r[0] for r in series.select(clean_region("weather_region")).distinct().collect() if r[0] is not None
    )
    weather = clean_weather(spark, data_dir).filter(F.col("region").isin(regions))
    return pivot_wide(weather, [], "timestamp", "region", list(WEATHER_VARIABLES), regions)


# ---------------------------------------------------------------- SQL of the results

LOCAL_OFFSETS_SQL = """
offsets AS (
  SELECT s.series_id, z.utc_offset_minutes AS off
  FROM market_series s JOIN zones z ON s.zone_code = z.zone_code
)"""

CLEAN_PRICE_CTE = "WITH" + LOCAL_OFFSETS_SQL + """,
clean_price AS (
  SELECT series_id, date, ptf, priceusd, priceeur FROM (
    SELECT p.series_id,
           make_timestamp(epoch_us(p.date) + o.off * 60000000::BIGINT) AS date,
           p.price AS ptf,
           CASE WHEN isnan(p.priceusd) THEN NULL ELSE p.priceusd END AS priceusd,
           CASE WHEN isnan(p.priceeur) THEN NULL ELSE p.priceeur END AS priceeur,
           row_number() OVER (PARTITION BY p.series_id, p.date ORDER BY p.price DESC, p.row_id DESC) AS rn
    FROM price_feed p JOIN offsets o ON p.series_id = o.series_id
    WHERE p.date IS NOT NULL AND p.price IS NOT NULL AND NOT isnan(p.price)
  ) WHERE rn = 1
)"""

CLEAN_SMF_CTE = """
clean_smf AS (
  SELECT f.series_id, make_timestamp(epoch_us(f.date) + o.off * 60000000::BIGINT) AS date,
         max(f.systemMarginalPrice) AS smf
  FROM smf_feed f JOIN offsets o ON f.series_id = o.series_id
  WHERE f.date IS NOT NULL AND f.systemMarginalPrice IS NOT NULL AND NOT isnan(f.systemMarginalPrice)
  GROUP BY 1, 2
)"""

CLEAN_PRICE_FEED_SQL = CLEAN_PRICE_CTE + "\nSELECT * FROM clean_price"

CLEAN_SMF_FEED_SQL = "WITH" + LOCAL_OFFSETS_SQL + "," + CLEAN_SMF_CTE + "\nSELECT * FROM clean_smf"

BUILD_MARKET_TABLE_SQL = CLEAN_PRICE_CTE + "," + CLEAN_SMF_CTE + """
SELECT p.series_id, p.date, p.ptf, p.priceusd, p.priceeur, s.smf
FROM clean_price p JOIN clean_smf s ON p.series_id = s.series_id AND p.date = s.date"""

CLEAN_LOAD_CTE = """
load_local AS (
  SELECT f.series_id, make_timestamp(epoch_us(f.date) + o.off * 60000000::BIGINT) AS d,
         trim(f.time) AS t, f.consumption
  FROM load_feed f JOIN offsets o ON f.series_id = o.series_id
  WHERE f.date IS NOT NULL
),
load_flag AS (
  SELECT series_id, bool_or(d <> date_trunc('day', d)) AS any_clock FROM load_local GROUP BY 1
),
load_times AS (
  SELECT l.series_id,
         CASE WHEN g.any_clock THEN l.d
              WHEN regexp_full_match(coalesce(l.t, ''), '\\d{1,2}:\\d{2}(:\\d{2})?')
                   AND CAST(split_part(l.t, ':', 1) AS INT) <= 23
                   AND CAST(split_part(l.t, ':', 2) AS INT) <= 59
                   AND coalesce(CAST(nullif(split_part(l.t, ':', 3), '') AS INT), 0) <= 59
              THEN date_trunc('day', l.d)
                   + to_seconds(CAST(split_part(l.t, ':', 1) AS BIGINT) * 3600
                                + CAST(split_part(l.t, ':', 2) AS BIGINT) * 60
                                + coalesce(CAST(nullif(split_part(l.t, ':', 3), '') AS BIGINT), 0))
              ELSE date_trunc('day', l.d) END AS date,
         l.consumption
  FROM load_local l JOIN load_flag g ON l.series_id = g.series_id
),
clean_load AS (
  SELECT series_id, CAST(date AS TIMESTAMP) AS date, max(consumption) AS consumption FROM load_times
  WHERE consumption IS NOT NULL AND NOT isnan(consumption) GROUP BY 1, 2
)"""

CLEAN_LOAD_FEED_SQL = "WITH" + LOCAL_OFFSETS_SQL + "," + CLEAN_LOAD_CTE + "\nSELECT * FROM clean_load"

CLEAN_GENERATION_CTE = """
gen_local AS (
  SELECT f.series_id, make_timestamp(epoch_us(f.date) + o.off * 60000000::BIGINT) AS d,
         TRY_CAST(trim(f.hour) AS INT) AS h,
         f.total AS generation,
         CASE WHEN isnan(f.naturalGas) THEN NULL ELSE f.naturalGas END AS naturalGas,
         CASE WHEN isnan(f.wind) THEN NULL ELSE f.wind END AS wind,
         CASE WHEN isnan(f.sun) THEN NULL ELSE f.sun END AS sun,
         CASE WHEN isnan(f.biomass) THEN NULL ELSE f.biomass END AS biomass,
         CASE WHEN isnan(f.hydro) THEN NULL ELSE f.hydro END AS hydro,
         CASE WHEN isnan(f.lignite) THEN NULL ELSE f.lignite END AS lignite
  FROM generation_feed f JOIN offsets o ON f.series_id = o.series_id
  WHERE f.date IS NOT NULL
),
gen_flag AS (
  SELECT series_id, bool_or(d <> date_trunc('day', d)) AS any_clock,
         coalesce(min(h) >= 1 AND max(h) <= 24, false) AS one_based
  FROM gen_local GROUP BY 1
),
gen_times AS (
  SELECT l.series_id,
         CAST(CASE WHEN g.any_clock THEN l.d
              ELSE date_trunc('day', l.d) + to_hours(coalesce(l.h, 0) - CASE WHEN g.one_based THEN 1 ELSE 0 END)
         END AS TIMESTAMP) AS date,
         l.generation, l.naturalGas, l.wind, l.sun, l.biomass, l.hydro, l.lignite
  FROM gen_local l JOIN gen_flag g ON l.series_id = g.series_id
),
clean_generation AS (
  SELECT series_id, date, generation, naturalGas, wind, sun, biomass, hydro, lignite FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, date ORDER BY generation DESC, naturalGas DESC NULLS LAST,
        wind DESC NULLS LAST, sun DESC NULLS LAST, biomass DESC NULLS LAST, hydro DESC NULLS LAST,
        lignite DESC NULLS LAST) AS rn FROM gen_times
    WHERE generation IS NOT NULL AND NOT isnan(generation)
  ) WHERE rn = 1
)"""

CLEAN_GENERATION_FEED_SQL = "WITH" + LOCAL_OFFSETS_SQL + "," + CLEAN_GENERATION_CTE + "\nSELECT * FROM clean_generation"

CLEAN_WEATHER_CTE = """
weather_typed AS (
  SELECT lower(trim(region)) AS region, timestamp,
         CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END AS temperature_2m,
         CASE WHEN isnan(relative_humidity_2m) THEN NULL ELSE relative_humidity_2m END AS relative_humidity_2m,
         CASE WHEN isnan(precipitation) THEN NULL ELSE precipitation END AS precipitation,
         CASE WHEN isnan(cloud_cover) THEN NULL ELSE cloud_cover END AS cloud_cover,
         CASE WHEN isnan(wind_speed_10m) THEN NULL ELSE wind_speed_10m END AS wind_speed_10m,
         CASE WHEN isnan(shortwave_radiation) THEN NULL ELSE shortwave_radiation END AS shortwave_radiation
  FROM weather_feed WHERE region IS NOT NULL AND timestamp IS NOT NULL
),
clean_weather AS (
  SELECT region, timestamp, temperature_2m, relative_humidity_2m, precipitation, cloud_cover,
         wind_speed_10m, shortwave_radiation FROM (
    SELECT *, row_number() OVER (
             PARTITION BY region, timestamp
             ORDER BY ((temperature_2m IS NOT NULL)::INT + (relative_humidity_2m IS NOT NULL)::INT
                     + (precipitation IS NOT NULL)::INT + (cloud_cover IS NOT NULL)::INT
                     + (wind_speed_10m IS NOT NULL)::INT + (shortwave_radiation IS NOT NULL)::INT) DESC,
                      temperature_2m DESC NULLS LAST, relative_humidity_2m DESC NULLS LAST,
                      precipitation DESC NULLS LAST, cloud_cover DESC NULLS LAST,
                      wind_speed_10m DESC NULLS LAST, shortwave_radiation DESC NULLS LAST) AS rn
    FROM weather_typed
  ) WHERE rn = 1
)"""

CLEAN_WEATHER_FEED_SQL = "WITH" + CLEAN_WEATHER_CTE + "\nSELECT * FROM clean_weather"

PRICE_NEWEST_REVISION_SQL = "WITH" + LOCAL_OFFSETS_SQL + """
SELECT series_id, date, ptf, priceusd, priceeur, row_id FROM (
  SELECT p.series_id, make_timestamp(epoch_us(p.date) + o.off * 60000000::BIGINT) AS date,
         CASE WHEN isnan(p.price) THEN NULL ELSE p.price END AS ptf,
         CASE WHEN isnan(p.priceusd) THEN NULL ELSE p.priceusd END AS priceusd,
         CASE WHEN isnan(p.priceeur) THEN NULL ELSE p.priceeur END AS priceeur,
         p.row_id,
         row_number() OVER (PARTITION BY p.series_id, p.date ORDER BY p.fetched_at DESC, p.row_id DESC) AS rn
  FROM price_feed p JOIN offsets o ON p.series_id = o.series_id
  WHERE p.date IS NOT NULL
) WHERE rn = 1"""
