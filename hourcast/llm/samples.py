"""Bounded samples of labelled documents for fitting."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, keep, rows: int, seed: int = 5):
    """At most `rows` labelled documents as a pandas frame (text, label), picked by a hash of their ids.

    `keep` is the condition on `doc_id` that training rows meet.  Labels other
    than 0 and 1 and documents without text take no part.  The ids are picked
    first, so only the sample's texts are moved.
    """
    ids = labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & keep)
    ids = ids.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    ids = ids.orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(rows)
    # Bounded by `rows`, so it can be sent to every worker.
    found = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").filter(F.length("text") > 0)
    return found.select("doc_id", "text", "label").toPandas().sort_values(["doc_id", "text"], ignore_index=True)


def id_remainder(by: int):
    """crc32 of the document id as text, modulo `by`."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % by


def sampled_texts(docs: DataFrame, rows: int, seed: int = 7) -> DataFrame:
    """Texts of at most `rows` documents, picked by a hash of text and id.  Only the picked ones are moved."""
    pick = docs.filter(F.length("text") > 0).select("text", F.xxhash64("doc_id", "text", F.lit(seed)).alias("_pick"))
    picked = pick.select("_pick").orderBy("_pick").limit(rows).distinct()
    # Bounded by `rows`, so it can be sent to every worker.
    return pick.join(F.broadcast(picked), "_pick", "left_semi").limit(rows).select("text")


def common_values(docs: DataFrame, values: Callable[[pa.Array], Iterator[np.ndarray]], rows: int = 2000,
                  share: float = 0.002) -> np.ndarray:
    """64-bit values that at least `share` of a bounded sample of documents have, ascending.

    `values` yields those of the texts, each text's distinct ones once.  They are counted by the workers; the driver gets the common ones only.
    """
    def each(batches):
        for batch in batches:
            for found in values(batch.column(0)):
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], names=["value"])

    counts = sampled_texts(docs, rows).mapInArrow(each, "value long").groupBy("value").count()
    found = counts.filter(F.col("count") >= max(3, int(share * rows))).select("value").toPandas()["value"]
    return np.sort(found.to_numpy(np.int64).view(np.uint64))
