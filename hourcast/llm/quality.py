"""Quality classifier on supervised subword embeddings.

A document is the average of learned vectors of its words and their character
n-grams, all hashed into one table; a softmax layer turns the average into
label odds.  Both are trained by stochastic gradient descent in NumPy.  The
layer is linear, so for scoring every table row shrinks to the one number that
it adds to the odds, and a whole text is scored by looking its features up.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from hourcast.llm.samples import id_remainder, labelled_sample
from hourcast.llm.text import WordHasher, byte_view, document_blocks
from hourcast.sources.tables import read_table

GRAMS = (3, 4, 5)
REPEATS = 3


def features(data: np.ndarray, offsets: np.ndarray, hasher: WordHasher, bits: int):
    """(document, bucket) of every word, repeated word, and n-gram inside a word with its bounding blanks."""
    shift = np.uint64(64 - bits)
    hashes, starts, _ = hasher.words(data, offsets, lower=False)
    document = np.searchsorted(offsets, starts, side="right") - 1
    yield document, (hashes >> shift).astype(np.int32)
    for back in range(1, REPEATS + 1):  # a word said again: one bucket for each distance, whatever the word
        again = np.flatnonzero((hashes[back:] == hashes[:-back]) & (document[back:] == document[:-back]))
        yield document[again], np.full(len(again), back, np.int32)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    flat = np.where(space, np.uint8(32), data)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    for n in GRAMS:
        if len(data) < n:
            continue
        size = len(data) - n + 1
        gram = np.full(size, np.uint64(n))
        for k in range(n):
            gram = gram * np.uint64(257) + flat[k:k + size]
        inside = owner[:size] == owner[n - 1:]
        for k in range(1, n - 1):
            inside &= ~space[k:k + size]
        at = np.flatnonzero(inside)
        yield owner[at], ((gram[at] * np.uint64(0x9E3779B97F4A7C15)) >> shift).astype(np.int32)


@dataclass
class SubwordModel:
    """What each feature bucket adds to the log-odds of label 1, and the odds of a text without features."""

    bits: int
    gain: np.ndarray
    bias: float

    def score(self, column) -> np.ndarray:
        """Probability of label 1 for each text of an Arrow column."""
        offsets, data = byte_view(column)
        out, hasher = np.empty(len(offsets) - 1), WordHasher()
        for first, last in document_blocks(offsets):
            own = offsets[first:last + 1] - offsets[first]
            total, count = np.zeros(last - first), np.zeros(last - first)
            for document, bucket in features(data[offsets[first]:offsets[last]], own, hasher, self.bits):
                total += np.bincount(document, self.gain[bucket], last - first)
                count += np.bincount(document, minlength=last - first)
            out[first:last] = total / np.maximum(count, 1)
        return 1 / (1 + np.exp(-np.clip(out + self.bias, -35, 35)))


def fit(texts: list[str], labels: np.ndarray, bits: int = 16, dim: int = 8, epochs: int = 8, rate: float = 8.0,
        batch: int = 32, seed: int = 3) -> SubwordModel:
    """Train the table and the output layer; with labels of one kind only, the odds are their smoothed share."""
    labels = np.asarray(labels, np.int64)
    prior = (labels.sum() + 0.5) / (len(labels) + 1)
    bias = float(np.log(prior / (1 - prior)))
    if len(np.unique(labels)) < 2:
        return SubwordModel(bits, np.zeros(1 << bits, np.float32), bias)
    hasher, rows, used = WordHasher(), [], []
    for i, text in enumerate(texts):
        data = np.frombuffer(text.encode(), np.uint8)
        found = [b for _, b in features(data, np.array([0, len(data)]), hasher, bits)]
        bucket, count = np.unique(np.concatenate(found), return_counts=True)
        if len(bucket):  # texts without words teach nothing
            rows.append((bucket, (count / count.sum()).astype(np.float32)))
            used.append(i)
    labels = labels[used]
    if not rows:
        return SubwordModel(bits, np.zeros(1 << bits, np.float32), bias)
    random = np.random.default_rng(seed)
    table = random.normal(0, 0.1, (1 << bits, dim)).astype(np.float32)
    output, offset = np.zeros((dim, 2), np.float32), np.array([0, bias], np.float32)
    steps, done = epochs * -(-len(rows) // batch), 0
    for _ in range(epochs):
        order = random.permutation(len(rows))
        for at in range(0, len(rows), batch):
            chosen = order[at:at + batch]
            speed = rate * (1 - done / steps)
            done += 1
            bucket = np.concatenate([rows[i][0] for i in chosen])
            share = np.concatenate([rows[i][1] for i in chosen])[:, None]
            border = np.cumsum([0] + [len(rows[i][0]) for i in chosen[:-1]])
            hidden = np.add.reduceat(table[bucket] * share, border)
            odds = hidden @ output + offset
            chance = np.exp(odds - odds.max(1, keepdims=True))
            error = chance / chance.sum(1, keepdims=True)
            error[np.arange(len(chosen)), labels[chosen]] -= 1
            back = np.repeat(error @ output.T, np.diff(np.append(border, len(bucket))), axis=0) * share
            output -= speed / len(chosen) * hidden.T @ error
            offset -= 0.1 * speed / len(chosen) * error.sum(0)
            np.subtract.at(table, bucket, speed * back)
    gain = output[:, 1] - output[:, 0]
    return SubwordModel(bits, table @ gain, float(offset[1] - offset[0]))


def score_documents(docs: DataFrame, model: SubwordModel, column: str = "quality_score") -> DataFrame:
    """Add the probability of label 1 for each whole `text`; null and empty texts get the odds of no features.

    A column of the same name is replaced.
    """
    docs = docs.drop(column)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 4 bytes for each of 2 ** bits buckets

    def score(batches):
        for batch in batches:
            values = pa.array(shared.value.score(batch.column("text")), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, values], names=[*batch.schema.names, column])

    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField(column, DoubleType())]))


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 6000) -> SubwordModel:
    """Fit on at most `sample_rows` labelled documents, none of the held-out fifth."""
    sample = labelled_sample(docs, labels, "quality", id_remainder(5) != 0, sample_rows)
    return fit(sample["text"].tolist(), sample["label"].to_numpy())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; label 1 is predicted from 0.3 on."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train(docs, read_table(spark, data_dir, "labels"))
    scored = score_documents(docs, model, "score")
    return scored.select("doc_id", F.coalesce(id_remainder(5) == 0, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))
