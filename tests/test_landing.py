"""Landing payloads in batches, with stops, and refreshing all clean tables."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from hourcast.plans import refresh


def _odd_payloads(spark, data_dir):
    """The stored payloads and some made up for the test: an unknown feed, no feed, an empty list and a broken body."""
    stored = spark.read.parquet(f"{data_dir}/payloads.parquet")
    one = stored.filter("feed = 'price'").limit(1)
    more = [(-1, "Price", None), (-2, None, None), (-3, "price", '{"items": []}'), (-4, "price", '{"items": [1'), (-5, "price", None)]
    for i, feed, body in more:
        row = one.withColumn("payload_id", F.lit(i).cast("long")).withColumn("feed", F.lit(feed).cast("string"))
        stored = stored.unionByName(row if body is None and i != -5 else row.withColumn("body", F.lit(body).cast("string")))
    return stored


def test_refresh_names_a_missing_column(spark, small_dir, tmp_path):
    for name in os.listdir(small_dir):
        if name != "smf_feed.parquet" and os.path.isfile(f"{small_dir}/{name}"):
            shutil.copy(f"{small_dir}/{name}", tmp_path)
    spark.read.parquet(f"{small_dir}/smf_feed.parquet").drop("systemMarginalPrice").write.parquet(f"{tmp_path}/smf_feed.parquet")
    with pytest.raises(ValueError, match="smf_feed lacks systemMarginalPrice"):
        refresh.refresh_clean_tables(spark, str(tmp_path), f"{tmp_path}/clean")
