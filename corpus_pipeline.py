"""Prepare a corpus for training: filter, deduplicate, mix and pack the documents, one stored stage after another."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm import jaccard, mixing, packing, quality, substrings
from hourcast.session import checkpoint_dir
from hourcast.sources.tables import read_table


def nested(docs: DataFrame) -> DataFrame:
    """The columns that operators read, and all but the text as `row`, so that no other name can clash."""
    return docs.select("doc_id", "text", "source", F.struct(*[c for c in docs.columns if c != "text"]).alias("row"))


def flat(rows: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of `docs`, from `text` and `row` or as given."""
    columns = {"text": F.col("text")} | changed
    return rows.select(*[columns[c].alias(c) if c in columns else F.col("row")[c].alias(c) for c in docs.columns])


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the labelled ones, does not reject."""
    model = quality.train(docs, read_table(spark, sf_dir, "labels"))
    return flat(quality.score_documents(nested(docs), model).filter("quality_score >= 0.3"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates; documents without words stay."""
    return flat(jaccard.first_of_groups(nested(docs)), docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document without the 100-byte strings that occurred before; characters cut in half go too."""
    kept = substrings.remove_repeats(nested(docs), carry=["row"], whole_characters=True)
    text = F.col("kept").cast("string")
    return flat(kept, docs, text=text, n_chars=F.char_length(text).cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as its source's target asks, which can be never."""
    taken = mixing.pareto_mix(nested(docs), carry=["text", "row"]).filter("copies > 0")
    return flat(taken.select("text", "row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents' tokens in sequences of 2,048."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", keep_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents.  Each is written to the shared checkpoint folder and read again by the next."""
    shared = checkpoint_dir(spark)
    if shared is None:
        raise ValueError("set spark.checkpoint.dir to a folder that all workers share")
    folder = f"{shared}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
