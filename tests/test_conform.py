"""Column standardization, prediction filtering and forecast filling on small made-up rows."""

import datetime as dt

import pytest

from hourcast.operators.conform import fill_with_forecast, standardize_columns
from hourcast.operators.history import filter_predictions

T0 = dt.datetime(2024, 5, 1, 0, 0)


def test_standardize_applies_aliases_and_checks(spark):
    df = spark.createDataFrame([(1, T0, 5.0, 2.0)], "series_id bigint, ` Tarih ` timestamp_ntz, MCP double, priceusd double")
    assert standardize_columns(df, "price").columns == ["series_id", "date", "ptf", "priceusd"]
    gen = spark.createDataFrame([(1, T0, "3", 9.0, 4.0)], "series_id bigint, date timestamp_ntz, saat string, total double, naturalGas double")
    assert standardize_columns(gen, "generation").columns == ["series_id", "date", "hour", "generation", "naturalGas"]
    clash = spark.createDataFrame([(T0, 1.0, 2.0)], "date timestamp_ntz, price double, mcp double")
    with pytest.raises(ValueError, match="both become"):
        standardize_columns(clash, "price")
    with pytest.raises(ValueError, match="required"):
        standardize_columns(spark.createDataFrame([(1.0,)], "load double"), "consumption")


def test_fill_with_forecast_keeps_observed_and_adds_no_rows(spark):
    h1 = T0 + dt.timedelta(hours=1)
    base = spark.createDataFrame([(1, T0, 10.0), (1, h1, None), (2, T0, None)], "series_id bigint, date timestamp_ntz, gen_wind double")
    fc = spark.createDataFrame([(1, T0, 99.0), (1, h1, 12.0), (1, h1, 12.0), (3, T0, 7.0)],
                               "series_id bigint, date timestamp_ntz, gen_wind double")
    got = sorted((r.series_id, r.date, r.gen_wind) for r in fill_with_forecast(base, fc, "gen_").collect())
    assert got == [(1, T0, 10.0), (1, h1, 12.0), (2, T0, None)]
    assert fill_with_forecast(base, None, "gen_") is base
    with pytest.raises(ValueError):
        fill_with_forecast(base, fc.withColumnRenamed("gen_wind", "wind"), "gen_")


def test_filter_predictions(spark):
    rows = [(1, T0, "v1", "latest", 5.0, T0, "a"), (1, T0, "v1", "latest", 6.0, T0 + dt.timedelta(hours=1), "b"),
            (1, T0, "v2", "backfill_full", 7.0, T0, "c"), (1, None, "v1", "latest", 1.0, T0, "d"),
            (1, T0, "v1", "latest", None, T0, "e")]
    df = spark.createDataFrame(rows, "series_id bigint, forecast_time timestamp_ntz, model_version string, "
                                     "prediction_type string, y_pred double, created_at timestamp_ntz, run_id string")
    assert filter_predictions(df, drop_duplicates=False).count() == 3
    newest = filter_predictions(df, model_version="v1", prediction_type="latest").collect()
    assert [(r.y_pred, r.run_id) for r in newest] == [(6.0, "b")]
