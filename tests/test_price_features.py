import pytest

from hourcast.plans import price_features as pf
from tests.conftest import duck
from tests.frames import assert_matches

K = ["series_id", "date"]
CASES = [
    (pf.calendar_features, pf.CALENDAR_FEATURES_SQL, K),
    (pf.price_lag_features, pf.PRICE_LAG_FEATURES_SQL, K),
    (pf.price_rolling_features, pf.PRICE_ROLLING_FEATURES_SQL, K),
    (pf.clip_bounds, pf.CLIP_BOUNDS_SQL, ["series_id"]),
    (pf.spike_flags, pf.SPIKE_FLAGS_SQL, K),
    (pf.regime_features, pf.REGIME_FEATURES_SQL, K),
    (pf.chronological_split, pf.CHRONOLOGICAL_SPLIT_SQL, K),
    (pf.recency_weights, pf.RECENCY_WEIGHTS_SQL, K),
    (pf.linear_weights, pf.LINEAR_WEIGHTS_SQL, K),
    (pf.naive_baseline, pf.NAIVE_BASELINE_SQL, ["series_id"]),
    (pf.rolling_trend, pf.ROLLING_TREND_SQL, K),
    (pf.recent_period, pf.RECENT_PERIOD_SQL, K),
    (pf.lag_sample, pf.LAG_SAMPLE_SQL, K),
    (pf.lag_correlation, pf.LAG_CORRELATION_SQL, ["series_id", "lag"]),
    (pf.autocorrelation, pf.AUTOCORRELATION_SQL, ["series_id", "lag"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_its_sql(spark, sf_dir, job, sql, key):
    assert_matches(job(spark, sf_dir), duck(sf_dir), sql, key)


def test_approx_bounds_within_rank_error(spark, sf_dir):
    exact = pf.clip_bounds(spark, sf_dir).toPandas().set_index("series_id")
    approx = pf.approx_clip_bounds(spark, sf_dir).toPandas().set_index("series_id")
    fit = pf.fitting_rows(pf._prices(spark, sf_dir)).select("series_id", "x").toPandas()
    for sid, grp in fit.groupby("series_id"):
        xs = grp["x"].sort_values().to_numpy()
        m = len(xs)
        for col, q in (("q_low", 0.01), ("q_high", 0.99)):
            value = approx.loc[sid, col]
            ranks = [i for i, v in enumerate(xs) if v == value]
            assert ranks, "approximate bound must be a data value"
            assert min(abs(r - q * m) for r in ranks) <= 0.01 * m + 1
        assert sid in exact.index


def test_flat_stretch_after_varied_prices_has_no_deviation(spark):
    from hourcast.functions import with_rolling
    from hourcast.operators.features import regime_columns, rolling_columns, series_window

    rows = [(1, i, (i * 7919 % 10007) / 7.0) for i in range(20_000)] + [(1, i, 61.37) for i in range(20_000, 20_300)]
    w = series_window(["series_id"], "date")
    cols = {**rolling_columns("x", (24, 168)), **regime_columns("x", w)}
    prices = with_rolling(spark.createDataFrame(rows, "series_id long, date long, x double"), w, ["x"])
    out = prices.select("date", *[c.alias(n) for n, c in cols.items()])
    flat = out.filter("date >= 20168").toPandas()
    assert len(flat) == 132
    assert (flat[["rolling_std_24", "rolling_std_168"]] == 0).all().all()
    assert (flat[["ptf_above_mean_24", "ptf_above_mean_168"]] == 0).all().all()


def test_constant_series_has_no_autocorrelation(spark, monkeypatch):
    rows = [(1, i, 0.1) for i in range(300)] + [(2, i, float(i % 2)) for i in range(300)]
    prices = spark.createDataFrame(rows, "series_id long, date long, x double")
    monkeypatch.setattr(pf, "_prices", lambda spark, data_dir: prices)
    out = pf.autocorrelation(spark, "").toPandas()
    assert out[out.series_id == 1]["acf"].isna().all()
    assert out[(out.series_id == 2) & (out.lag == 0)]["acf"].tolist() == [pytest.approx(1.0)]


def test_week_statistics_match_a_plain_window(spark):
    from hourcast.functions import with_rolling
    from hourcast.operators.features import series_window

    values = [None if i in (300, 301, 700) else 1e6 + (i * 7919 % 1009) / 7.0 for i in range(1200)]
    prices = spark.createDataFrame([(1, i, v) for i, v in enumerate(values)], "series_id long, date long, x double")
    for current in (False, True):
        got = with_rolling(prices, series_window(["series_id"], "date"), ["x"], include_current=current).orderBy("date").toPandas()
        x = got["x"] if current else got["x"].shift(1)
        for n in (24, 168):
            for stat in ("mean", "std", "min", "max"):
                want = getattr(x.rolling(n), stat)()
                assert (got[f"_x_{stat}_{n}"].isna() == want.isna()).all()
                assert got[f"_x_{stat}_{n}"].dropna().tolist() == pytest.approx(want.dropna().tolist(), rel=1e-7)
