"""The streaming cleaner against the batch rule: batches, arrival order and restarts must not matter."""

import glob
import os
import shutil
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F
from hourcast.operators.clean import series_offsets
from hourcast.plans.feeds import CLEAN_PRICE_FEED_SQL
from hourcast.streaming import clean_feed
from tests.conftest import duck
from tests.frames import assert_matches


def _land(spark, raw, folder, parts):
    """Write raw rows as landing files, one per slice of fetched_at order."""
    ordered = raw.withColumn("_slice", F.ntile(parts).over(Window.orderBy("fetched_at", "row_id")))
    for i in range(1, parts + 1):
        ordered.filter(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(f"{folder}/part{i:02d}.parquet")


def test_stream_in_batches_with_restart_equals_batch_cleaning(spark, small_dir):
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    raw = spark.read.parquet(os.path.join(small_dir, "price_feed.parquet"))
    staged, landing = f"{work}/staged", f"{work}/landing"
    _land(spark, raw, staged, 6)
    offsets = series_offsets(spark.read.parquet(os.path.join(small_dir, "market_series.parquet")),
                             spark.read.parquet(os.path.join(small_dir, "zones.parquet")))
    os.makedirs(landing)
    names = sorted(os.listdir(staged))
    store, ck = f"{work}/clean", f"{work}/checkpoint"
    for wave in (names[:3], names[3:]):
        for n in wave:
            (part,) = glob.glob(f"{staged}/{n}/part-*.parquet")
            shutil.copy(part, f"{landing}/{n}")
        q = clean_feed.start_clean_price_stream(spark, landing, offsets, store, ck, glob="*.parquet",
                                                files_per_batch=1, schema=raw.schema)
        q.awaitTermination()
    assert_matches(clean_feed.read_clean(spark, store), duck(small_dir), CLEAN_PRICE_FEED_SQL, key=["series_id", "date"])


def test_replayed_batch_changes_nothing(spark, small_dir):
    work = tempfile.mkdtemp(prefix="replay-", dir="/tmp")
    raw = spark.read.parquet(os.path.join(small_dir, "price_feed.parquet"))
    offsets = series_offsets(spark.read.parquet(os.path.join(small_dir, "market_series.parquet")),
                             spark.read.parquet(os.path.join(small_dir, "zones.parquet")))
    candidates = clean_feed.batch_candidates(raw, offsets)
    store = f"{work}/clean"
    clean_feed.merge_into_clean(spark, candidates, store)
    clean_feed.merge_into_clean(spark, candidates, store)
    assert_matches(clean_feed.read_clean(spark, store), duck(small_dir), CLEAN_PRICE_FEED_SQL, key=["series_id", "date"])


def test_a_feed_stored_as_a_folder_is_streamed(spark, small_dir, tmp_path):
    for name in ("market_series", "zones"):
        shutil.copy(f"{small_dir}/{name}.parquet", tmp_path)
    spark.read.parquet(f"{small_dir}/price_feed.parquet").repartition(3).write.parquet(f"{tmp_path}/price_feed.parquet")
    assert_matches(clean_feed.stream_clean_feed(spark, str(tmp_path)), duck(small_dir), CLEAN_PRICE_FEED_SQL, key=["series_id", "date"])
