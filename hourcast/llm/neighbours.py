"""Approximate nearest neighbours by cross-polytope hashing.

A fast pseudo-rotation (random signs and a Hadamard transform, three times)
turns each unit vector, and the vector's bucket is its nearest signed axis.
Every table has its own rotation.  A query looks into the buckets of its
nearest few axes, and what it finds there is ranked by exact inner products.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourcast.session import materialize
from hourcast.sources.tables import read_table


class CrossPolytope:
    """Signed-axis buckets of vectors, in `tables` independent rotations."""

    def __init__(self, dim: int, tables: int, seed: int = 1):
        self.dim, self.size = dim, 1 << max(0, dim - 1).bit_length()
        self.signs = np.random.default_rng(seed).choice([-1.0, 1.0], (tables, 3, self.size))

    def rotate(self, vectors: np.ndarray, table: int) -> np.ndarray:
        x = np.zeros((len(vectors), self.size))
        x[:, :self.dim] = vectors
        for signs in self.signs[table]:
            x *= signs
            half = 1
            while half < self.size:  # the Hadamard transform, one butterfly at a time
                pairs = x.reshape(len(x), -1, 2, half)
                x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), -1)
                half *= 2
        return x

    def buckets(self, vectors: np.ndarray, table: int, probes: int = 1) -> np.ndarray:
        """The `probes` nearest signed axes, nearest first: 2 * axis, plus 1 on the positive side."""
        x = self.rotate(vectors, table)
        signed = np.stack([-x, x], axis=2).reshape(len(x), -1)
        if probes == 1:
            return signed.argmax(axis=1)[:, None]
        return np.argsort(-signed, axis=1, kind="stable")[:, :probes]


def _usable(vectors: DataFrame, dim: int) -> DataFrame:
    """Rows whose vector has `dim` finite components, not all zero, as packed doubles."""
    kept = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    kept = kept.filter(F.col("vec_id").isNotNull() & (F.size("embedding") == dim))

    def packed(batches):
        for batch in batches:
            column = batch.column(1)
            flat = column.flatten()
            values = flat.to_numpy(zero_copy_only=False).reshape(-1, dim)  # a null component becomes NaN
            good = np.isfinite(values).all(axis=1) & values.any(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).filter(pa.array(good)), pa.array([v.tobytes() for v in values[good]], pa.binary())],
                names=["vec_id", "vector"])

    return kept.mapInArrow(packed, "vec_id long, vector binary")


def _matrix(column, dim: int) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.float64).reshape(-1, dim)


def nearest(vectors: DataFrame, is_query, k: int = 20, tables: int = 12, probes: int = 8, block: int = 4000,
            seed: int = 1) -> DataFrame:
    """The `k` nearest rows found for every row of (vec_id, embedding) that meets the condition `is_query`.

    Returns query_id, rank (from 1), vec_id and score, the inner product in
    double precision, ties to the smaller vec_id.  A query itself is no candidate.
    Vectors that are null, zero, of another length than most, or that hold null or
    non-finite components take no part; rows that repeat an id count once.

    Queries look into at least `probes` buckets of each table, and into more where
    those would hold fewer than `k` other rows on average, so that a table of up to
    k + 1 rows gives all its candidates.  Buckets are dealt in blocks of about `block`
    rows, so a bucket that many rows share is no single task's.  Each block returns a
    query's `k` best rows in it, among which are all of its `k` best overall.
    """
    sizes = vectors.groupBy(F.size("embedding").alias("dim")).count().filter("dim > 0")
    common = sizes.orderBy(F.desc("count"), "dim").first()
    out = "query_id long, vec_id long, score double"
    if common is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    dim, hasher = common["dim"], CrossPolytope(common["dim"], tables, seed)
    rows = materialize(_usable(vectors, dim).dropDuplicates(["vec_id"]))
    n, axes = rows.count(), 2 * hasher.size
    probes = min(axes, max(probes, -(-(k + 1) * axes // max(1, n))))

    def index(batches):
        for batch in batches:
            vectors = _matrix(batch.column(1).to_pylist(), dim)
            for table in range(tables):
                bucket = hasher.buckets(vectors, table)[:, 0].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(vectors), table, np.int32)), pa.array(bucket), *batch.columns],
                    names=["table", "bucket", "vec_id", "vector"])

    def probe(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                vectors = _matrix(part.column(1).to_pylist(), dim)
                for table in range(tables):
                    bucket = hasher.buckets(vectors, table, probes).astype(np.int32)
                    each = np.repeat(np.arange(len(vectors)), bucket.shape[1])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(each), table, np.int32)), pa.array(bucket.ravel()), part.column(0).take(pa.array(each)),
                         part.column(1).take(pa.array(each))],
                        names=["table", "bucket", "query_id", "query"])

    held = rows.mapInArrow(index, "table int, bucket int, vec_id long, vector binary")
    # One row per table and bucket: tables * axes at most.
    parts = F.broadcast(materialize(held.groupBy("table", "bucket").agg(F.ceil(F.count("*") / block).cast("int").alias("parts"))))
    held = held.join(parts, ["table", "bucket"]).withColumn("part", F.expr("pmod(xxhash64(vec_id), parts)")).drop("parts")
    asked = rows.filter(is_query).mapInArrow(probe, "table int, bucket int, query_id long, query binary")
    asked = asked.join(parts, ["table", "bucket"]).withColumn("part", F.explode(F.expr("sequence(0L, parts - 1L)"))).drop("parts")

    def compare(queries: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(found):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        candidates, ids = _matrix(found["vector"], dim), found["vec_id"].to_numpy()
        longest = np.linalg.norm(candidates, axis=1).max()
        result = []
        for at in range(0, len(queries), 64):
            part = queries.iloc[at:at + 64]
            asked_for, own = _matrix(part["query"], dim), part["query_id"].to_numpy()
            near = asked_for @ candidates.T
            near[own[:, None] == ids] = -np.inf
            if len(ids) > k:
                # The products may be rounded otherwise than the scores below, so the k-th gets a little slack.
                slack = 1e-12 * np.linalg.norm(asked_for, axis=1) * longest
                floor = np.partition(near, len(ids) - k, axis=1)[:, len(ids) - k] - slack
                left, right = np.nonzero((near >= floor[:, None]) & (near > -np.inf))
            else:
                left, right = np.nonzero(near > -np.inf)
            # The same sum for the same vectors, wherever they stand: equal vectors tie exactly.
            score = (asked_for[left] * candidates[right]).sum(axis=1)
            order = np.lexsort((ids[right], -score, left))
            left, right, score = left[order], right[order], score[order]
            best = np.arange(len(left)) - np.searchsorted(left, left) < k
            result.append(pd.DataFrame({"query_id": own[left[best]], "vec_id": ids[right[best]], "score": score[best]}))
        return pd.concat(result)

    keys = ["table", "bucket", "part"]
    found = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(compare, out)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector, searched among all vectors."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
