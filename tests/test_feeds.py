import datetime as dt

import pytest
from pyspark.sql import functions as F

from hourcast.operators.clean import keep_best, time_from_clock_text, with_local_time
from hourcast.plans import feeds
from tests.conftest import duck
from tests.frames import assert_matches

CASES = [
    (feeds.clean_price_feed, feeds.CLEAN_PRICE_FEED_SQL, ["series_id", "date"]),
    (feeds.clean_smf_feed, feeds.CLEAN_SMF_FEED_SQL, ["series_id", "date"]),
    (feeds.clean_load_feed, feeds.CLEAN_LOAD_FEED_SQL, ["series_id", "date"]),
    (feeds.clean_generation_feed, feeds.CLEAN_GENERATION_FEED_SQL, ["series_id", "date"]),
    (feeds.clean_weather_feed, feeds.CLEAN_WEATHER_FEED_SQL, ["region", "timestamp"]),
    (feeds.build_market_table, feeds.BUILD_MARKET_TABLE_SQL, ["series_id", "date"]),
    (feeds.price_newest_revision, feeds.PRICE_NEWEST_REVISION_SQL, ["series_id", "date"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_its_sql(spark, request, job, sql, key, which):
    data_dir = request.getfixturevalue(which)
    assert_matches(job(spark, data_dir), duck(data_dir), sql, key)


def test_a_time_of_day_counts_even_on_rows_without_a_value(spark, tmp_path):
    # Made up for the test: series 1 has one reading at 05:00 without a value, series 2 has none.
    day = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    five = day + dt.timedelta(hours=5)
    tables = {
        "zones": ([("Z", 0)], "zone_code string, utc_offset_minutes int"),
        "market_series": ([(1, "Z"), (2, "Z")], "series_id long, zone_code string"),
        "load_feed": ([(1, day, "05:00", 1.0), (1, five, "05:00", None), (2, day, "05:00", 2.0), (2, None, "01:00", 3.0)],
                      "series_id long, date timestamp, time string, consumption double"),
        "generation_feed": ([(1, day, "5", 1.0), (1, five, "5", None), (2, day, "5", 2.0), (2, day, "0", None)],
                            "series_id long, date timestamp, hour string, total double"),
    }
    for name, (rows, schema) in tables.items():
        table = spark.createDataFrame(rows, schema)
        if name == "generation_feed":
            table = table.selectExpr("*", *[f"cast(null as double) {c}" for c in feeds.GENERATION_SOURCES])
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    want = [(1, dt.datetime(2024, 5, 1), 1.0), (2, dt.datetime(2024, 5, 1, 5), 2.0)]
    for job in (feeds.clean_load_feed, feeds.clean_generation_feed):
        assert sorted(tuple(r)[:3] for r in job(spark, str(tmp_path)).collect()) == want


def test_clock_texts_are_read_once(spark, sf_dir):
    texts = {"9:30": 34200, " 23:59:58 ": 86398, "24:00": 0, "12:60": 0, "1:2": 0, "12:30:": 0, "noon": 0, "": 0, None: 0}
    rows = spark.createDataFrame([(i, dt.datetime(2024, 5, 1), text) for i, text in enumerate(texts)], "key long, day timestamp_ntz, clock string")
    built = time_from_clock_text(rows, ["key"], "day", "clock").orderBy("key").collect()
    assert [(r.day - dt.datetime(2024, 5, 1)).total_seconds() for r in built] == list(texts.values())
    # The date is filtered and grouped by, and neither may read the text again.
    assert feeds.clean_load(spark, sf_dir)._jdf.queryExecution().optimizedPlan().toString().count("RLIKE(") == 1


def test_only_clean_rows_of_a_feed_are_shuffled(spark):
    # Made up for the test: two series, one of which writes no clock.
    feed = spark.sql("""SELECT * FROM VALUES (1L, TIMESTAMP'2024-05-01 00:00:00', '05:00', 7.0), (2L, TIMESTAMP'2024-05-01 00:00:00', NULL, 8.0)
                        AS t(series_id, date, time, x)""")
    offsets = spark.sql("SELECT id AS series_id, 60 AS utc_offset_minutes FROM range(1, 3)")
    stated = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as if the planner took each table for a large one
    try:
        local = with_local_time(feed, offsets)
        built = time_from_clock_text(feed.withColumn("date", F.to_timestamp_ntz("date")), ["series_id"], "date", "time")
        for df in (local, built):
            assert "SortMergeJoin" not in df._jdf.queryExecution().executedPlan().toString()
        assert {r.series_id: r.date for r in local.collect()} == dict.fromkeys((1, 2), dt.datetime(2024, 5, 1, 1))
        assert {r.series_id: r.date.hour for r in built.collect()} == {1: 5, 2: 0}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", stated)


def test_the_best_row_is_found_without_repeating_its_ranked_values(spark):
    rows = spark.createDataFrame([(1, 5.0, 1, "a"), (1, 5.0, 2, "b"), (1, None, 9, "c"), (2, None, 3, "d")], "k int, x double, n int, s string")
    best = keep_best(rows, ["k"], ["x", F.col("n")], ["s", "x", "n"])
    assert sorted(map(tuple, best.collect())) == [(1, "b", 5.0, 2), (2, "d", None, 3)]
    plan = keep_best(rows, ["k"], ["x", "n"], ["s", "x", "n"])._jdf.queryExecution().optimizedPlan().toString()
    struct = plan[plan.index("max(struct("):].split("))")[0]
    assert struct.count("x#") == struct.count("n#") == 1
