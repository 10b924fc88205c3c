"""Keep the clean hourly price table current from the raw price feed as a stream.

The raw feed is read with a file stream source; every micro-batch is reduced
to its best row per (series, local hour) and merged into the clean table by
the same rule as the batch cleaner: the largest valid price, then the
greatest arrival id.  That rule is a maximum, so merging is associative,
commutative and idempotent: any split of the input into batches, any
arrival order, late rows of any age and a batch replayed after a failure all
give the same table.  No watermark is needed because the clean table itself
is the state; only the months a batch touches are read and rewritten.

Progress lives in the stream checkpoint, so a restart resumes after the last
committed batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.functions.columns import is_valid_number, nan_to_null
from hourcast.operators.clean import keep_best, series_offsets, with_local_time
from hourcast.session import checkpoint_dir
from hourcast.sources import store
from hourcast.sources.tables import read_table, stream_source, table_path

KEY = ["series_id", "date"]
STORED = ["series_id", "date", "ptf", "row_id", "priceusd", "priceeur"]
PARTITION = "month"
CLEAN_COLUMNS = ["series_id", "date", "ptf", "priceusd", "priceeur"]


def best_prices(rows: DataFrame) -> DataFrame:
    """Best stored row per (series, local hour): largest price, then greatest arrival id."""
    return keep_best(rows, KEY, ["ptf", "row_id"], ["ptf", "row_id", "priceusd", "priceeur"]).select(*STORED)


def batch_candidates(raw: DataFrame, offsets: DataFrame) -> DataFrame:
    """Valid raw rows of one micro-batch at the series' local hour, reduced to one per key."""
    local = with_local_time(raw.select("series_id", "date", "price", "row_id", "priceusd", "priceeur"), offsets)
    valid = local.filter(F.col("date").isNotNull() & is_valid_number("price")).select(
        "series_id", "date", F.col("price").alias("ptf"), "row_id",
        nan_to_null("priceusd").alias("priceusd"), nan_to_null("priceeur").alias("priceeur"))
    return best_prices(valid)


def _with_partition(df: DataFrame) -> DataFrame:
    return df.withColumn(PARTITION, F.date_format("date", "yyyy-MM"))


def merge_into_clean(spark: SparkSession, candidates: DataFrame, store_path: str) -> None:
    """Merge one batch's candidates into the clean store, rewriting only the months it touches."""
    def merge(existing, new):
        rows = new.drop(PARTITION) if existing is None else existing.drop(PARTITION).unionByName(new.drop(PARTITION))
        return _with_partition(best_prices(rows))

    store.upsert_partitions(spark, _with_partition(candidates), store_path, merge, PARTITION)


def start_clean_price_stream(spark: SparkSession, source_dir: str, offsets: DataFrame, store_path: str,
                             checkpoint_location: str, glob: str = "*.parquet", files_per_batch: int | None = None,
                             available_now: bool = True, schema=None):
    """Start the stream from raw price files under `source_dir` into the clean store at `store_path`.

    `available_now` processes everything present and stops (a scheduled run);
    otherwise the query keeps running and picks up new files as they land.
    """
    if schema is None:
        schema = spark.read.option("pathGlobFilter", glob).parquet(source_dir).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    raw = reader.parquet(source_dir)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        merge_into_clean(spark, batch_candidates(batch, offsets), store_path)

    writer = raw.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_clean(spark: SparkSession, store_path: str) -> DataFrame:
    return store.read_table_parts(spark, store_path).select(*CLEAN_COLUMNS)


def stream_clean_feed(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the stored raw price feed into a fresh clean table and return that table.

    The clean store and the stream checkpoint go to `work_dir`, by default a
    new folder under the cluster's shared `spark.checkpoint.dir`.
    """
    base = work_dir or checkpoint_dir(spark)
    if base is None:
        raise ValueError("set spark.checkpoint.dir (a shared folder) or pass work_dir")
    run = f"{base.rstrip('/')}/stream_clean_feed/{uuid.uuid4().hex}"
    offsets = series_offsets(read_table(spark, data_dir, "market_series"), read_table(spark, data_dir, "zones"))
    folder, files = stream_source(spark, table_path(data_dir, "price_feed"))
    query = start_clean_price_stream(spark, folder, offsets, f"{run}/clean", f"{run}/checkpoint", glob=files)
    query.awaitTermination()
    return read_clean(spark, f"{run}/clean")
