"""Saved versions of fitted models, with all that scoring needs.

A version holds the model table, the models' feature list, the clip bounds they were
fitted with and reports of the fit.  Its card is written last, so a version whose save
stopped halfway is never loaded.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.session import checkpoint_dir

_CARD = "kind string, version string, features array<string>, has_bounds boolean, folder string, saved_at timestamp"


@dataclass(frozen=True)
class SavedModels:
    """One loaded version."""

    version: str
    features: list[str]
    models: DataFrame
    bounds: DataFrame | None
    folder: str


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder that all workers share."""
    shared = checkpoint_dir(spark)
    if shared is None:
        raise ValueError("set spark.checkpoint.dir to a folder that all workers share, or pass a folder")
    return f"{shared.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def save_models(registry: str, kind: str, version: str, features: list[str], models: DataFrame, bounds: DataFrame | None = None,
                reports: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None) -> SavedModels:
    """Save a version and load it again; each of `reports`, made from the saved models, is written beside them."""
    spark, folder = models.sparkSession, f"{registry}/{kind}/{version}-{uuid.uuid4().hex}"
    models.write.parquet(f"{folder}/models")
    if bounds is not None:
        bounds.write.parquet(f"{folder}/bounds")
    stored = spark.read.parquet(f"{folder}/models")
    for name, report in (reports or {}).items():
        report(stored).write.parquet(f"{folder}/{name}")
    card = spark.createDataFrame([(kind, version, features, bounds is not None, folder)],
                                 "kind string, version string, features array<string>, has_bounds boolean, folder string")
    card.withColumn("saved_at", F.current_timestamp()).coalesce(1).write.mode("append").json(f"{registry}/cards")
    return load_models(spark, registry, kind, version)


def load_models(spark: SparkSession, registry: str, kind: str, version: str | None = None) -> SavedModels:
    """The named version, or the newest; none is an error."""
    cards = spark.read.schema(_CARD).json(f"{registry}/cards").filter(F.col("kind") == kind)
    if version is not None:
        cards = cards.filter(F.col("version") == version)
    card = cards.orderBy(F.desc("version"), F.desc("saved_at")).first()
    if card is None:
        raise LookupError(f"no saved {kind} models{f' of version {version}' if version else ''} in {registry}")
    bounds = spark.read.parquet(f"{card.folder}/bounds") if card.has_bounds else None
    return SavedModels(card.version, card.features, spark.read.parquet(f"{card.folder}/models"), bounds, card.folder)


def require_features(columns: Iterable[str], saved: SavedModels) -> None:
    """Fail, naming them, when the rows lack features that the models were fitted on."""
    missing = [f for f in saved.features if f not in columns]
    if missing:
        raise ValueError(f"rows lack features of models {saved.version}: {', '.join(missing)}")
