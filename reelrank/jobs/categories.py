"""Train, save and evaluate the category model."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from reelrank.operators.categories import (
    NUM_FEATURES,
    category_accuracy,
    is_training_video,
    predict_categories,
    train_category_model,
)
from reelrank.sources.tables import read_table, write_table
from reelrank.sources.versions import VersionedFolder

log = logging.getLogger(__name__)


def learn_categories(
    videos: DataFrame,
    path: str,
    published_before: date,
    num_features: int = NUM_FEATURES,
) -> float | None:
    """Train on videos published before the cutoff, save the ``model`` and write ``predictions`` for the rest.

    Logs and returns the accuracy on the held-out videos that have a category label.
    """
    spark = videos.sparkSession
    is_training = is_training_video(published_before)
    model = train_category_model(videos.filter(is_training), num_features)
    if model is not None:
        folder = VersionedFolder(spark, f"{path}/model")
        segment = folder.new_segment()
        model.save(segment)
        folder.commit(folder.parts_of(segment))
    write_table(
        predict_categories(videos.filter(~is_training), model),
        f"{path}/predictions",
        "replace",
    )
    num_evaluated, accuracy = category_accuracy(read_predictions(spark, path)).first()
    log.info("category accuracy on %d held-out videos: %s", num_evaluated, accuracy)
    return accuracy


def load_category_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load the latest model saved by :func:`learn_categories`."""
    folder = VersionedFolder.committed(spark, f"{path}/model")
    return PipelineModel.load((folder.root / folder.parts[0]).uri)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, f"{path}/predictions")
