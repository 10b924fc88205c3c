import datetime as dt
import json
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourcast.operators import settlement as st
from hourcast.operators import signals as sg
from hourcast.plans import signals as s
from hourcast.plans.feeds import market_table
from tests.conftest import duck
from tests.frames import assert_matches

S = ["series_id"]
CASES = [
    (s.price_regime, s.PRICE_REGIME_SQL, ["series_id", "forecast_time"]),
    (s.risk_flags, s.RISK_FLAGS_SQL, ["series_id", "forecast_time"]),
    (s.decision_signals, s.DECISION_SIGNALS_SQL, ["series_id", "forecast_time"]),
    (s.signal_summary, s.SIGNAL_SUMMARY_SQL, S),
    (s.top_signal_hours, s.TOP_SIGNAL_HOURS_SQL, ["series_id", "list", "rank"]),
    (s.settlement_backtest, s.SETTLEMENT_BACKTEST_SQL, ["series_id", "forecast_time"]),
    (s.backtest_summary, s.BACKTEST_SUMMARY_SQL, S),
    (s.best_worst_hours, s.BEST_WORST_HOURS_SQL, ["series_id", "list", "rank"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_its_sql(spark, request, job, sql, key, which):
    data_dir = request.getfixturevalue(which)
    assert_matches(job(spark, data_dir), duck(data_dir), sql, key)


def _horizon(spark, values):
    t0 = dt.datetime(2024, 1, 1)
    rows = [(1, t0 + dt.timedelta(hours=i), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "series_id long, forecast_time timestamp_ntz, y_pred double")


@pytest.mark.parametrize("values,expected", [
    ([1, 2, 3, 4, 5], ["low", "low", "normal", "high", "high"]),
    ([1, 2, 2, 3, 4, 5], ["low", "low", "low", "normal", "high", "high"]),
    ([1, 1, 1, 1, 2, 3], ["low", "low", "normal", "normal", "high", "high"]),
    ([7], ["low"]),
])
def test_regime_edges_and_rank_fallback(spark, values, expected):
    out = _horizon(spark, values).select("forecast_time", sg.regime_column(["series_id"]).alias("r")).orderBy("forecast_time")
    assert [r.r for r in out.collect()] == expected


def test_risk_scores_hand_computed(spark):
    h = _horizon(spark, [100, 110, 120, 200, 130, 90, 135, 140]).withColumns(sg.horizon_columns(["series_id"]))
    scored = h.withColumns(sg.risk_columns(["series_id"])).withColumns(sg.score_columns())
    rows = scored.orderBy("forecast_time").collect()
    assert [r.risk_score for r in rows] == [0, 0, 0, 4, 0, 2.5, 0, 0]


def test_single_row_is_low_regime_high_risk(spark):
    sig = sg.decision_signals(_horizon(spark, [42]), ["series_id"]).collect()[0]
    assert (sig.price_regime, sig.risk_score, sig.risk_label, sig.decision_signal) == (
        "low", 3.0, "high_risk", "LOW_PRICE_VOLATILE")


def test_settlement_example(spark):
    df = spark.createDataFrame([(1, "HIGH_VALUE_HOUR", 110.0, 2000.0, 1800.0)],
                               "series_id long, decision_signal string, actual_generation_mwh double, ptf double, smf double")
    out = st.compare(st.settle(st.settle(st.strategy_bids(df, F.lit(100.0)), "baseline"), "strategy")).collect()[0]
    assert out.baseline_total_revenue == pytest.approx(218000)
    assert out.strategy_total_revenue == pytest.approx(222000)
    assert out.delta_total_revenue == pytest.approx((120 - 100) * (2000 - 1800))


def test_replayed_days_stand_alone_and_end_with_the_latest_backtest(spark, small_dir, tmp_path):
    days = s.replay_bidding(spark, small_dir).toPandas().set_index(["series_id", "day"])
    latest = s.backtest_summary(spark, small_dir).toPandas()
    for r in latest.itertuples():
        day = days.loc[(r.series_id, r.last_forecast_time.date())]
        assert day.hours == r.rows and day.gain == pytest.approx(r.gain, abs=1e-5)
        assert day.baseline_abs_imbalance == pytest.approx(r.baseline_abs_imbalance)
    history = spark.read.parquet(f"{small_dir}/prediction_history.parquet").filter("forecast_time is not null and y_pred is not null")
    assert len(days) == history.selectExpr("series_id", "to_date(forecast_time)").distinct().count()
    hours = sg.newest_forecasts(history).select("series_id", F.col("forecast_time").alias("date"))
    assert days.priced_hours.sum() == hours.join(market_table(spark, small_dir), ["series_id", "date"]).count()
    gone = days.index[len(days) // 2][1]
    for name in ("price_feed", "smf_feed", "generation_feed", "market_series", "zones"):
        shutil.copy(f"{small_dir}/{name}.parquet", tmp_path)
    history.filter(F.to_date("forecast_time") != F.lit(gone)).write.parquet(f"{tmp_path}/prediction_history.parquet")
    rest = s.replay_bidding(spark, str(tmp_path)).toPandas().set_index(["series_id", "day"]).sort_index()
    want = days[days.index.get_level_values("day") != gone].sort_index()
    assert rest.index.equals(want.index) and np.allclose(rest.astype(float), want.astype(float))


def test_summary_documents_read_back(spark, small_dir, tmp_path):
    from hourcast.plans import documents

    bodies = documents.publish_summaries(spark, small_dir, str(tmp_path)).collect()
    assert {b.document for b in bodies} == set(documents.DOCUMENTS)
    totals = {r.series_id: r for r in s.backtest_summary(spark, small_dir).collect()}
    stored = {r.series_id: r for r in spark.read.json(f"{tmp_path}/settlement-documents").collect()}
    assert stored.keys() == totals.keys()
    for i, r in stored.items():
        assert r.totals.gain == pytest.approx(totals[i].gain) and [h["rank"] for h in r.hours["best"]] == [1, 2, 3, 4, 5]
    signal = json.loads(next(b.body for b in bodies if b.document == "signals"))
    assert sum(signal["signals"].values()) == sum(signal["risks"].values()) == signal["hours"]
    assert signal["top_hours"]["risk"][0]["rank"] == 1
    errors = json.loads(next(b.body for b in bodies if b.document == "evaluation"))
    assert sum(m["n"] for m in errors["models"]) == errors["overall"]["n"]
