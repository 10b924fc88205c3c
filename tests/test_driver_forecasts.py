"""Saved driver models, forecasts of past hours and the gaps that they fill."""

import datetime as dt

import pytest
from hourcast.sources import registry as reg


def test_the_newest_version_is_loaded(spark, tmp_path):
    models = spark.createDataFrame([(1, b"m")], "series_id long, model binary")
    for version in ("v2", "v3", "v1"):
        reg.save_models(str(tmp_path), "price", version, ["a"], models, models if version == "v1" else None)
    assert reg.load_models(spark, str(tmp_path), "price").version == "v3"
    assert reg.load_models(spark, str(tmp_path), "price", "v1").bounds.count() == 1
