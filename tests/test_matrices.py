import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from hourcast.operators import arrays as ar
from hourcast.plans import matrices as mx
from hourcast.plans.feeds import clean_price_feed
from tests.conftest import duck
from tests.frames import assert_matches


def test_load_matrix_matches_its_sql(spark, sf_dir):
    assert_matches(mx.load_feature_matrix(spark, sf_dir), duck(sf_dir), mx.LOAD_FEATURE_MATRIX_SQL, ["series_id", "date"])


def test_generation_matrix_is_complete_and_keyed(spark, sf_dir):
    m = mx.generation_feature_matrix(spark, sf_dir)
    assert m.count() > 0
    assert m.groupBy("series_id", "target", "date").count().filter("count > 1").count() == 0
    for c in m.columns:
        assert m.filter(F.col(c).isNull()).count() == 0


def test_price_matrix_has_all_price_features_and_one_latest_row(spark, sf_dir):
    m = mx.price_matrix(spark, sf_dir, "train")
    names = mx.price_feature_columns()
    assert len(names) == len(set(names)) and set(names) <= set(m.columns)
    assert m.count() > 0
    # Rows need 336 earlier prices and 24 later ones, nothing else.
    clean = clean_price_feed(spark, sf_dir).groupBy("series_id").count()
    want = {r.series_id: r["count"] - 360 for r in clean.collect() if r["count"] > 360}
    assert {r.series_id: r["count"] for r in m.groupBy("series_id").count().collect()} == want
    assert m.filter("target IS NULL OR lag_336 IS NULL").count() == 0
    latest = mx.price_matrix(spark, sf_dir, "inference_latest")
    assert latest.groupBy("series_id").count().filter("count > 1").count() == 0


def test_gaps_in_other_feeds_keep_their_rows_and_stay_missing(spark):
    hour = F.timestamp_add("HOUR", F.col("id").cast("int"), F.expr("TIMESTAMP_NTZ'2024-01-01 00:00:00'"))
    price = (F.col("id") * 37 % 101 + 1).cast("double")
    rows = spark.range(600).select(
        F.lit(1).cast("long").alias("series_id"), hour.alias("date"), price.alias("ptf"), price.alias("priceusd"),
        price.alias("priceeur"), F.col("id"), *[price.alias(c) for c in mx.EXOGENOUS_COLUMNS if c not in ("smf_smf", "gen_sun")],
        F.when(~F.col("id").between(400, 429), price).alias("smf_smf"), F.lit(None).cast("double").alias("gen_sun"))
    bounds = spark.createDataFrame([(1, 0.0, 100.0)], "series_id long, q_low double, q_high double")
    feats = mx.with_look_back(rows.drop("id"), bounds, with_target=False)
    found = feats.orderBy("date").select("smf_smf", "smf_smf_lag_24", "gen_sun", "gen_sun_lag_1").toPandas()
    assert len(found) == 600 - 336
    at = 400 - 336
    assert found["smf_smf"].isna().tolist() == [at <= i < at + 30 for i in range(len(found))]
    assert found["smf_smf_lag_24"].isna().tolist() == [at + 24 <= i < at + 54 for i in range(len(found))]
    assert found[["gen_sun", "gen_sun_lag_1"]].isna().all().all()


def test_only_readings_are_shuffled_for_the_price_matrix(spark, small_dir):
    plan = mx.price_feature_matrix(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    # The features come after the last shuffle.
    assert plan.index("FlatMapGroupsInPandas") < plan.index("RepartitionByExpression")


def test_array_features_match_pandas():
    x = np.random.default_rng(1).normal(size=500)
    x[300] = np.nan
    before, got = pd.Series(x).shift(1), ar.rolling(x)
    for n in (24, 168):
        for stat in ("mean", "std", "min", "max"):
            assert np.allclose(got[f"{stat}_{n}"], getattr(before.rolling(n), stat)(), equal_nan=True)
    flat = ar.rolling(np.full(200, 0.1))
    assert flat["std_24"][-1] == flat["std_168"][-1] == 0 and np.isclose(flat["mean_168"][-1], 0.1)
    assert np.allclose(ar.lag(x, -24)[:-24], x[24:], equal_nan=True) and np.isnan(ar.lag(x[:5], 7)).all()


def test_the_latest_row_needs_only_its_look_back(spark, small_dir):
    kept = mx.look_back(clean_price_feed(spark, small_dir)).groupBy("series_id").count().collect()
    assert kept and max(r["count"] for r in kept) == 337
    latest = mx.price_matrix(spark, small_dir, "inference_latest").toPandas().sort_values("series_id", ignore_index=True)
    every = mx.price_matrix(spark, small_dir, "inference_backfill").toPandas().sort_values(["series_id", "date"])
    pd.testing.assert_frame_equal(latest, every.groupby("series_id").tail(1).reset_index(drop=True))
