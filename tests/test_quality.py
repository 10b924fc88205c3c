import pytest

from hourcast.plans import quality as q
from tests.conftest import duck
from tests.frames import assert_matches

S = ["series_id"]
CASES = [
    (q.missing_hours, q.MISSING_HOURS_SQL, ["series_id", "date"]),
    (q.duplicate_counts, q.DUPLICATE_COUNTS_SQL, S),
    (q.step_histogram, q.STEP_HISTOGRAM_SQL, ["series_id", "step_hours"]),
    (q.series_coverage, q.SERIES_COVERAGE_SQL, S),
    (q.null_profile, q.NULL_PROFILE_SQL, ["column"]),
    (q.feed_overlap, q.FEED_OVERLAP_SQL, S),
    (q.weather_usable_columns, q.WEATHER_USABLE_COLUMNS_SQL, ["region", "variable"]),
    (q.describe_series, q.DESCRIBE_SERIES_SQL, S),
    (q.box_outliers, q.BOX_OUTLIERS_SQL, S),
    (q.seasonal_profile, q.SEASONAL_PROFILE_SQL, ["series_id", "dimension", "bucket"]),
    (q.monthly_average, q.MONTHLY_AVERAGE_SQL, ["series_id", "month_end"]),
    (q.price_spread, q.PRICE_SPREAD_SQL, S),
    (q.spread_histogram, q.SPREAD_HISTOGRAM_SQL, ["series_id", "bin"]),
    (q.weather_lag_features, q.WEATHER_LAG_FEATURES_SQL, ["region", "timestamp"]),
    (q.plan_load_windows, q.PLAN_LOAD_WINDOWS_SQL, ["feed", "series_id", "region", "chunk_start"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_its_sql(spark, request, job, sql, key, which):
    data_dir = request.getfixturevalue(which)
    assert_matches(job(spark, data_dir), duck(data_dir), sql, key)
