"""Quality reports and descriptive statistics of the clean feeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.functions.columns import nan_to_null, rolling, with_rolling
from hourcast.operators import profile, quality
from hourcast.operators.clean import WEATHER_VARIABLES, clean_region
from hourcast.operators.features import series_window
from hourcast.plans.feeds import (
    CLEAN_PRICE_CTE,
    CLEAN_SMF_CTE,
    CLEAN_WEATHER_CTE,
    clean_price,
    clean_smf,
    clean_weather,
    market_table,
    offsets,
)
from hourcast.sources.tables import read_table

KEYS = ["series_id"]


def missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.missing_hours(clean_price(spark, data_dir, by_series=True).select("series_id", "date"), KEYS)


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus raw rows per series before cleaning, and after it (always 0)."""
    # The offset is constant per series, so distinct instants are distinct local hours.
    before = quality.surplus_counts(read_table(spark, data_dir, "price_feed").select("series_id", "date"), KEYS)
    after = quality.surplus_counts(clean_price(spark, data_dir).select("series_id", "date"), KEYS).select(
        "series_id", F.col("raw_rows").alias("clean_rows"), F.col("surplus_before").alias("surplus_after")
    )
    return before.join(after, KEYS, "left").select(
        "series_id", "raw_rows", "distinct_keys", "surplus_before",
        F.coalesce("clean_rows", F.lit(0)).alias("clean_rows"),
        F.coalesce("surplus_after", F.lit(0)).alias("surplus_after"),
    )


def step_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.step_histogram(clean_price(spark, data_dir, by_series=True).select("series_id", "date"), KEYS)


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.coverage(clean_price(spark, data_dir), KEYS)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_profile(read_table(spark, data_dir, "price_feed"))


def feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    price = clean_price(spark, data_dir).select("series_id", "date")
    smf = clean_smf(spark, data_dir).select("series_id", "date")
    p = price.groupBy(*KEYS).agg(F.min("date").alias("price_first"), F.max("date").alias("price_last"))
    s = smf.groupBy(*KEYS).agg(F.min("date").alias("smf_first"), F.max("date").alias("smf_last"))
    shared = price.join(smf, ["series_id", "date"]).groupBy(*KEYS).agg(F.count(F.lit(1)).alias("shared"))
    return p.join(s, KEYS, "full").join(shared, KEYS, "left").select(
        "series_id", "price_first", "price_last", "smf_first", "smf_last", F.coalesce("shared", F.lit(0)).alias("shared")
    )


def weather_usable_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = read_table(spark, data_dir, "weather_feed").select(
        clean_region("region").alias("region"), "timestamp", *[nan_to_null(v).alias(v) for v in WEATHER_VARIABLES]
    ).filter(F.col("region").isNotNull() & F.col("timestamp").isNotNull())
    counts = quality.distinct_value_counts(feed, ["region"], WEATHER_VARIABLES)
    return counts.filter(F.col("distinct_values") >= 2)


def describe_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe(clean_price(spark, data_dir), KEYS, "ptf")


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.box_stats(clean_price(spark, data_dir, by_series=True), KEYS, "ptf").select(
        "series_id", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"
    )


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.seasonal_profile(clean_price(spark, data_dir), KEYS, "date", "ptf")


def monthly_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.monthly_average(clean_price(spark, data_dir), KEYS, "date", "ptf").select("series_id", "month_end", "mean")


def price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    spread = market_table(spark, data_dir).select("series_id", (F.col("smf") - F.col("ptf")).alias("s"))
    return spread.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n"), F.avg("s").alias("mean_spread"), F.median("s").alias("median_spread"),
        F.stddev_samp("s").alias("std_spread"), F.min("s").alias("min_spread"), F.max("s").alias("max_spread"),
    )


def spread_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Distribution of the hourly spread (system marginal minus day-ahead price) per series, equal-width bins."""
    from hourcast.operators.evaluation import histogram

    spread = market_table(spark, data_dir).select("series_id", (F.col("smf") - F.col("ptf")).alias("spread"))
    return histogram(spread, KEYS, "spread", bins).withColumnRenamed("mean_error", "mean_spread")


def weather_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    w = series_window(["region"], "timestamp")
    cols = []
    for v in WEATHER_VARIABLES:
        cols += [F.lag(v, k).over(w).alias(f"weather_{v}_lag_{k}") for k in (1, 24, 168)]
        cols += [rolling(v, "mean", n).alias(f"weather_{v}_rolling_mean_{n}") for n in (24, 168)]
    weather = clean_weather(spark, data_dir, by_region=True)
    return with_rolling(weather, w, WEATHER_VARIABLES, ("mean",)).select("region", "timestamp", *cols)


# Chunk sizes of the incremental downloads, in days.
CHUNK_DAYS = {"price": 7, "smf": 7, "load": 7, "generation": 7, "weather": 30}
FIRST_LOAD_DATE = dt.date(2018, 1, 1)


def plan_load_windows(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Next download window per feed and key, cut into inclusive date chunks.

    The window starts one day before the newest stored local time (re-reading
    an overlap absorbs late revisions), or at the first load date for a key
    with nothing stored; it ends at `as_of` (system marginal price: a day earlier).
    """
    from hourcast.operators.clean import with_local_time

    series = read_table(spark, data_dir, "market_series")
    offs = offsets(spark, data_dir)
    newest = []
    for feed, table in (("price", "price_feed"), ("smf", "smf_feed"), ("load", "load_feed"), ("generation", "generation_feed")):
        local = with_local_time(read_table(spark, data_dir, table).select("series_id", "date"), offs)
        stored = local.groupBy("series_id").agg(F.max("date").alias("_newest"))
        keys = series.select("series_id").distinct().join(stored, "series_id", "left")
        newest.append(keys.select(F.lit(feed).alias("feed"), "series_id", F.lit(None).cast("string").alias("region"), "_newest"))
    regions = series.select(clean_region("weather_region").alias("region")).distinct()
    stored_w = read_table(spark, data_dir, "weather_feed").select(clean_region("region").alias("region"), "timestamp") \
        .groupBy("region").agg(F.max("timestamp").alias("_newest"))
    newest.append(regions.join(stored_w, "region", "left").select(
        F.lit("weather").alias("feed"), F.lit(None).cast("bigint").alias("series_id"), "region", "_newest"))
    allk = newest[0]
    for other in newest[1:]:
        allk = allk.unionByName(other)
    start = F.coalesce(F.to_date(F.timestamp_add("DAY", F.lit(-1), F.col("_newest"))), F.lit(FIRST_LOAD_DATE))
    end = F.when(F.col("feed") == "smf", F.lit(as_of - dt.timedelta(days=1))).otherwise(F.lit(as_of))
    days = F.when(F.col("feed") == "weather", CHUNK_DAYS["weather"]).otherwise(CHUNK_DAYS["price"])
    windows = allk.select("feed", "series_id", "region", start.alias("_s"), end.alias("_e"), days.alias("_d")) \
        .filter(F.col("_s") <= F.col("_e"))
    starts = F.sequence(F.col("_s"), F.col("_e"), F.make_interval(days=F.col("_d")))
    chunks = windows.select("feed", "series_id", "region", "_e", "_d", F.explode(starts).alias("chunk_start"))
    return chunks.select(
        "feed", "series_id", "region", "chunk_start",
        F.least(F.date_add("chunk_start", F.col("_d") - 1), F.col("_e")).alias("chunk_end"),
    )


# ---------------------------------------------------------------- SQL of the results

MISSING_HOURS_SQL = CLEAN_PRICE_CTE + """,
nx AS (
  SELECT series_id, date, lead(date) OVER (PARTITION BY series_id ORDER BY date) AS nxt FROM clean_price
)
SELECT series_id, CAST(unnest(generate_series(date + INTERVAL 1 HOUR, nxt - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS TIMESTAMP) AS date
FROM nx WHERE nxt > date + INTERVAL 1 HOUR"""

DUPLICATE_COUNTS_SQL = CLEAN_PRICE_CTE + """,
raw AS (
  SELECT series_id, count(*) AS raw_rows,
         count(DISTINCT date) + max(CASE WHEN date IS NULL THEN 1 ELSE 0 END) AS distinct_keys
  FROM price_feed GROUP BY 1
),
cl AS (SELECT series_id, count(*) AS clean_rows, count(*) - count(DISTINCT date) AS surplus_after FROM clean_price GROUP BY 1)
SELECT r.series_id, r.raw_rows, r.distinct_keys, r.raw_rows - r.distinct_keys AS surplus_before,
       coalesce(c.clean_rows, 0) AS clean_rows, coalesce(c.surplus_after, 0) AS surplus_after
FROM raw r LEFT JOIN cl c ON r.series_id = c.series_id"""

STEP_HISTOGRAM_SQL = CLEAN_PRICE_CTE + """
SELECT series_id, step_hours, count(*) AS count FROM (
  SELECT series_id,
         CAST(floor(epoch(date - lag(date) OVER (PARTITION BY series_id ORDER BY date)) / 3600) AS BIGINT) AS step_hours
  FROM clean_price
) WHERE step_hours IS NOT NULL GROUP BY 1, 2"""

SERIES_COVERAGE_SQL = CLEAN_PRICE_CTE + """
SELECT series_id, min(date) AS first_time, max(date) AS last_time, count(*) AS observed,
       CAST(floor(epoch(max(date) - min(date)) / 3600) AS BIGINT) + 1 AS expected,
       CAST(floor(epoch(max(date) - min(date)) / 3600) AS BIGINT) + 1 - count(*) AS missing
FROM clean_price GROUP BY 1"""

_PRICE_FEED_COLUMNS = ("row_id", "series_id", "zone_code", "date", "price", "priceusd", "priceeur",
                       "_chunk_start", "_chunk_end", "fetched_at", "year", "month")

NULL_PROFILE_SQL = "WITH counts AS (\n" + "\nUNION ALL\n".join(
    f"  SELECT '{c}' AS \"column\", count(*) FILTER (WHERE \"{c}\" IS NULL) AS nulls, count(*) AS total FROM price_feed"
    for c in _PRICE_FEED_COLUMNS
) + """
)
SELECT "column", nulls,
       CASE WHEN total = 0 THEN 0.0 ELSE round(100.0 * nulls / total, 2) END AS pct,
       CAST(row_number() OVER (ORDER BY nulls DESC, "column" ASC) AS INT) AS rank
FROM counts"""

FEED_OVERLAP_SQL = CLEAN_PRICE_CTE + "," + CLEAN_SMF_CTE + """,
p AS (SELECT series_id, min(date) AS price_first, max(date) AS price_last FROM clean_price GROUP BY 1),
s AS (SELECT series_id, min(date) AS smf_first, max(date) AS smf_last FROM clean_smf GROUP BY 1),
sh AS (SELECT a.series_id, count(*) AS shared FROM clean_price a JOIN clean_smf b
       ON a.series_id = b.series_id AND a.date = b.date GROUP BY 1)
SELECT coalesce(p.series_id, s.series_id) AS series_id, price_first, price_last, smf_first, smf_last,
       coalesce(sh.shared, 0) AS shared
FROM p FULL JOIN s ON p.series_id = s.series_id
LEFT JOIN sh ON sh.series_id = coalesce(p.series_id, s.series_id)"""

WEATHER_USABLE_COLUMNS_SQL = """
WITH w AS (
  SELECT lower(trim(region)) AS region, * EXCLUDE (region) FROM weather_feed
  WHERE region IS NOT NULL AND timestamp IS NOT NULL
),
long AS (
""" + "\nUNION ALL\n".join(
    f"  SELECT region, '{v}' AS variable, CASE WHEN isnan({v}) THEN NULL ELSE {v} END AS value FROM w" for v in WEATHER_VARIABLES
) + """
)
SELECT region, variable, count(DISTINCT value) AS distinct_values FROM long WHERE value IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT value) >= 2"""

DESCRIBE_SERIES_SQL = CLEAN_PRICE_CTE + """
SELECT series_id, count(ptf) AS count, avg(ptf) AS mean, stddev_samp(ptf) AS std, min(ptf) AS min, max(ptf) AS max,
       quantile_cont(ptf, 0.01) AS p01, quantile_cont(ptf, 0.05) AS p05, quantile_cont(ptf, 0.25) AS p25,
       quantile_cont(ptf, 0.50) AS p50, quantile_cont(ptf, 0.75) AS p75, quantile_cont(ptf, 0.95) AS p95,
       quantile_cont(ptf, 0.99) AS p99
FROM clean_price GROUP BY 1"""

BOX_OUTLIERS_SQL = CLEAN_PRICE_CTE + """,
q AS (SELECT series_id, quantile_cont(ptf, 0.25) AS q1, quantile_cont(ptf, 0.5) AS median,
             quantile_cont(ptf, 0.75) AS q3 FROM clean_price GROUP BY 1)
SELECT q.series_id, q1, median, q3,
       min(ptf) FILTER (WHERE ptf >= q1 - 1.5 * (q3 - q1) AND ptf <= q3 + 1.5 * (q3 - q1)) AS whisker_low,
       max(ptf) FILTER (WHERE ptf >= q1 - 1.5 * (q3 - q1) AND ptf <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (WHERE ptf < q1 - 1.5 * (q3 - q1) OR ptf > q3 + 1.5 * (q3 - q1)) AS outliers
FROM clean_price c JOIN q ON c.series_id = q.series_id GROUP BY q.series_id, q1, median, q3"""

SEASONAL_PROFILE_SQL = CLEAN_PRICE_CTE + """,
d AS (
  SELECT series_id, ptf, 'hour' AS dimension, hour(date) AS bucket FROM clean_price
  UNION ALL SELECT series_id, ptf, 'weekday', isodow(date) - 1 FROM clean_price
  UNION ALL SELECT series_id, ptf, 'weekend', CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END FROM clean_price
  UNION ALL SELECT series_id, ptf, 'month', month(date) FROM clean_price
)
SELECT series_id, dimension, CAST(bucket AS INT) AS bucket,
       CASE WHEN dimension = 'weekday' THEN
         ['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'][bucket + 1] END AS weekday_name,
       n, mean
FROM (SELECT series_id, dimension, bucket, count(*) AS n, avg(ptf) AS mean FROM d GROUP BY 1, 2, 3)"""

MONTHLY_AVERAGE_SQL = CLEAN_PRICE_CTE + """,
m AS (SELECT series_id, last_day(date) AS month_end, avg(ptf) AS mean FROM clean_price GROUP BY 1, 2),
span AS (SELECT series_id, min(month_end) AS a, max(month_end) AS b FROM m GROUP BY 1),
spine AS (
  SELECT series_id, last_day(CAST(unnest(generate_series(date_trunc('month', a), date_trunc('month', b), INTERVAL 1 MONTH)) AS DATE)) AS month_end
  FROM span
)
SELECT spine.series_id, spine.month_end, m.mean FROM spine
LEFT JOIN m ON spine.series_id = m.series_id AND spine.month_end = m.month_end"""

PRICE_SPREAD_SQL = CLEAN_PRICE_CTE + "," + CLEAN_SMF_CTE + """
SELECT p.series_id, count(*) AS n, avg(s.smf - p.ptf) AS mean_spread, median(s.smf - p.ptf) AS median_spread,
       stddev_samp(s.smf - p.ptf) AS std_spread, min(s.smf - p.ptf) AS min_spread, max(s.smf - p.ptf) AS max_spread
FROM clean_price p JOIN clean_smf s ON p.series_id = s.series_id AND p.date = s.date GROUP BY 1"""


SPREAD_HISTOGRAM_SQL = CLEAN_PRICE_CTE + "," + CLEAN_SMF_CTE + """,
spread AS (SELECT p.series_id, s.smf - p.ptf AS spread
           FROM clean_price p JOIN clean_smf s ON p.series_id = s.series_id AND p.date = s.date),
b AS (
  SELECT x.series_id, x.spread, r.lo, r.hi, r.mean_spread,
         CASE WHEN r.hi = r.lo THEN 1 ELSE least(CAST(floor((x.spread - r.lo) / ((r.hi - r.lo) / 50)) AS BIGINT) + 1, 50) END AS bin
  FROM spread x JOIN (SELECT series_id, min(spread) AS lo, max(spread) AS hi, avg(spread) AS mean_spread
                      FROM spread GROUP BY 1) r ON x.series_id = r.series_id
)
SELECT series_id, CAST(bin AS INT) AS bin, lo + (bin - 1) * ((hi - lo) / 50) AS bin_lo,
       CASE WHEN bin = 50 THEN hi ELSE lo + bin * ((hi - lo) / 50) END AS bin_hi,
       count(*) AS count, mean_spread
FROM b GROUP BY series_id, bin, lo, hi, mean_spread"""


def _wfull(v: str, n: int) -> str:
    w = f"OVER (PARTITION BY region ORDER BY timestamp ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)"
    return f"CASE WHEN count({v}) {w} = {n} THEN avg({v}) {w} END"


WEATHER_LAG_FEATURES_SQL = "WITH" + CLEAN_WEATHER_CTE + """
SELECT region, timestamp,
""" + ",\n".join(
    ",\n".join(
        [f"  lag({v}, {k}) OVER (PARTITION BY region ORDER BY timestamp) AS weather_{v}_lag_{k}" for k in (1, 24, 168)]
        + [f"  {_wfull(v, n)} AS weather_{v}_rolling_mean_{n}" for n in (24, 168)]
    )
    for v in WEATHER_VARIABLES
) + """
FROM clean_weather"""

PLAN_LOAD_WINDOWS_SQL = """
WITH offsets AS (
  SELECT s.series_id, z.utc_offset_minutes AS off FROM market_series s JOIN zones z ON s.zone_code = z.zone_code
),
stored AS (
  SELECT 'price' AS feed, f.series_id, max(make_timestamp(epoch_us(f.date) + o.off * 60000000::BIGINT)) AS newest
  FROM price_feed f JOIN offsets o ON f.series_id = o.series_id GROUP BY 1, 2
  UNION ALL
  SELECT 'smf', f.series_id, max(make_timestamp(epoch_us(f.date) + o.off * 60000000::BIGINT))
  FROM smf_feed f JOIN offsets o ON f.series_id = o.series_id GROUP BY 1, 2
  UNION ALL
  SELECT 'load', f.series_id, max(make_timestamp(epoch_us(f.date) + o.off * 60000000::BIGINT))
  FROM load_feed f JOIN offsets o ON f.series_id = o.series_id GROUP BY 1, 2
  UNION ALL
  SELECT 'generation', f.series_id, max(make_timestamp(epoch_us(f.date) + o.off * 60000000::BIGINT))
  FROM generation_feed f JOIN offsets o ON f.series_id = o.series_id GROUP BY 1, 2
),
keys AS (
  SELECT fd.feed, s.series_id, CAST(NULL AS VARCHAR) AS region, st.newest
  FROM (SELECT DISTINCT series_id FROM market_series) s
  CROSS JOIN (VALUES ('price'), ('smf'), ('load'), ('generation')) fd(feed)
  LEFT JOIN stored st ON st.feed = fd.feed AND st.series_id = s.series_id
  UNION ALL
  SELECT 'weather', CAST(NULL AS BIGINT), r.region, w.newest
  FROM (SELECT DISTINCT lower(trim(weather_region)) AS region FROM market_series) r
  LEFT JOIN (SELECT lower(trim(region)) AS region, max(timestamp) AS newest FROM weather_feed GROUP BY 1) w
    ON w.region = r.region
),
win AS (
  SELECT feed, series_id, region,
         coalesce(CAST(newest - INTERVAL 1 DAY AS DATE), DATE '2018-01-01') AS s,
         CASE WHEN feed = 'smf' THEN DATE '2024-12-31' ELSE DATE '2025-01-01' END AS e,
         CASE WHEN feed = 'weather' THEN 30 ELSE 7 END AS d
  FROM keys
),
chunks AS (
  SELECT feed, series_id, region, e, d, CAST(unnest(generate_series(s, e, to_days(d))) AS DATE) AS chunk_start
  FROM win WHERE s <= e
)
SELECT feed, series_id, region, chunk_start, least(chunk_start + (d - 1), e) AS chunk_end FROM chunks"""
