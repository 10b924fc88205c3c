"""Reading actual prices from a file or a folder of files."""

import datetime as dt
import os
import tempfile

import pytest

from hourcast.sources.tables import read_actuals

T0 = dt.datetime(2024, 3, 1, 0, 0)


def _write(spark, rows, path):
    spark.createDataFrame(rows, "series_id bigint, date timestamp_ntz, ptf double, row_id bigint").coalesce(1) \
        .write.parquet(path)


def test_folder_of_files_keeps_last_arrival_and_drops_bad_rows(spark):
    root = tempfile.mkdtemp(prefix="actuals-", dir="/tmp")
    h1 = T0 + dt.timedelta(hours=1)
    _write(spark, [(1, T0, 10.0, 1), (1, h1, 11.0, 2), (1, None, 5.0, 3)], f"{root}/2024/03/a.parquet")
    # odd rows: a revision with a later arrival, a NaN price, a null price and a repeated row
    _write(spark, [(1, T0, 9.0, 7), (1, h1, float("nan"), 8), (2, T0, None, 9), (2, h1, 20.0, 4), (2, h1, 20.0, 4)],
           f"{root}/2024/04/b.parquet")
    got = sorted((r.series_id, r.date, r.ptf) for r in read_actuals(spark, root).collect())
    assert got == [(1, T0, 9.0), (1, h1, 11.0), (2, h1, 20.0)]


def test_single_file_and_empty_input(spark):
    root = tempfile.mkdtemp(prefix="actuals-", dir="/tmp")
    _write(spark, [(3, T0, 1.5, 1)], f"{root}/one.parquet")
    (part,) = [f for f in os.listdir(f"{root}/one.parquet") if f.endswith(".parquet")]
    assert [r.ptf for r in read_actuals(spark, f"{root}/one.parquet/{part}").collect()] == [1.5]
    _write(spark, [(3, None, 1.5, 1), (3, T0, None, 2)], f"{root}/bad.parquet")
    with pytest.raises(ValueError):
        read_actuals(spark, f"{root}/bad.parquet")
