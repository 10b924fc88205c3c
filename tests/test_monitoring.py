import pytest

from hourcast.plans import monitoring as m
from tests.conftest import duck
from tests.frames import assert_matches

S = ["series_id"]
CASES = [
    (m.latest_per_hour, m.LATEST_PER_HOUR_SQL, ["series_id", "forecast_time"]),
    (m.latest_run, m.LATEST_RUN_SQL, None),
    (m.upsert_predictions, m.UPSERT_PREDICTIONS_SQL, ["series_id", "forecast_time", "model_version", "prediction_type"]),
    (m.unscored_rows, m.UNSCORED_ROWS_SQL, ["series_id", "date"]),
    (m.evaluate_forecasts, m.EVALUATE_FORECASTS_SQL, ["series_id", "forecast_time", "model_version", "prediction_type"]),
    (m.regression_metrics, m.REGRESSION_METRICS_SQL, ["series_id", "model_version", "prediction_type"]),
    (m.grouped_metrics, m.GROUPED_METRICS_SQL, ["series_id", "grouping", "model_version", "prediction_type"]),
    (m.evaluation_coverage, m.EVALUATION_COVERAGE_SQL, S),
    (m.monitor_kpis, m.MONITOR_KPIS_SQL, S),
    (m.mae_by_hour, m.MAE_BY_HOUR_SQL, ["series_id", "hour"]),
    (m.daily_mae, m.DAILY_MAE_SQL, ["series_id", "day"]),
    (m.error_histogram, m.ERROR_HISTOGRAM_SQL, ["series_id", "bin"]),
    (m.worst_errors, m.WORST_ERRORS_SQL, ["series_id", "rank"]),
    (m.forecast_freshness, m.FORECAST_FRESHNESS_SQL, S),
    (m.upcoming_forecast, m.UPCOMING_FORECAST_SQL, ["series_id", "forecast_time"]),
    (m.recent_rows, m.RECENT_ROWS_SQL, ["series_id", "rank"]),
    (m.filter_domains, m.FILTER_DOMAINS_SQL, ["kind", "value"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_its_sql(spark, request, job, sql, key, which):
    data_dir = request.getfixturevalue(which)
    assert_matches(job(spark, data_dir), duck(data_dir), sql, key)


def test_overview_keeps_every_newest_prediction(spark, sf_dir):
    ov = m.forecast_overview(spark, sf_dir)
    newest = m.latest_per_hour(spark, sf_dir)
    assert ov.filter("model_version IS NOT NULL").count() == newest.count()
    assert ov.filter("actual_available IS NULL").count() == 0
