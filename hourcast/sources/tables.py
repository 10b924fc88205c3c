"""Reading the stored tables.

Each table lives as Parquet under one data folder (`{data_dir}/{name}.parquet`,
a file or a partitioned directory).  Readers only name columns; Catalyst prunes
the scan to the columns a job uses and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_TABLES = (
    "price_feed",
    "smf_feed",
    "load_feed",
    "generation_feed",
    "weather_feed",
)
REFERENCE_TABLES = ("zones", "market_series")
STORE_TABLES = ("prediction_history", "payloads")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one stored table; partition columns of a partitioned directory are recovered."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_source(spark: SparkSession, path: str) -> tuple[str, str]:
    """(folder, file pattern) to stream a stored table from, be it one file or a folder of them."""
    make = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = make(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(make(path)).isDirectory():
        return path, "*.parquet"
    folder, name = path.rsplit("/", 1)
    return folder, name


def read_feed(spark: SparkSession, path: str, schema=None, merge_schema: bool = False) -> DataFrame:
    """Scan a raw feed written by the append sink (a file or a year/month partitioned folder).

    A missing path raises, as a feed that was never loaded is an error for the
    jobs that clean it.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    return reader.parquet(path)


def read_any(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read Parquet or headed CSV chosen by the path's suffix; other suffixes are errors."""
    lower = path.lower().rstrip("/")
    if lower.endswith(".parquet"):
        return read_feed(spark, path, schema)
    if lower.endswith(".csv"):
        reader = spark.read.option("header", "true")
        reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
        return reader.csv(path)
    raise ValueError(f"unsupported table format: {path}")


def read_actuals(spark: SparkSession, path: str, keys=("series_id",), time: str = "date", value: str = "ptf",
                 arrival: str | None = "row_id") -> DataFrame:
    """Actual prices from one Parquet file or every `*.parquet` file under a folder (at any depth).

    Rows with a missing time or a missing or NaN value are dropped; per key and
    time the row with the greatest `arrival` wins (the value breaks ties, or
    decides alone when there is no arrival column).  No usable row is an error.
    """
    from pyspark.sql import functions as F

    from hourcast.operators.clean import keep_best

    reader = spark.read
    if not path.rstrip("/").lower().endswith(".parquet"):
        reader = reader.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    raw = reader.parquet(path)
    valid = raw.filter(F.col(time).isNotNull() & F.col(value).isNotNull() & ~F.isnan(value))
    rank = ([arrival] if arrival and arrival in raw.columns else []) + [value]
    best = keep_best(valid, [*keys, time], rank, [value])
    if best.isEmpty():
        raise ValueError(f"no usable actual prices under {path}")
    return best
