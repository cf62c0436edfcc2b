"""Predict a video's category from its text using MLlib's complement naive Bayes.

The complement variant (Rennie et al., 2003) is robust to class imbalance. Feature hashing keeps the
model size independent of the vocabulary and catalogue size.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, desc, lit

from reelrank.functions.dates import utc_day_start
from reelrank.functions.text import extract_video_terms

NUM_FEATURES = 1 << 16
# The model has one weight per category and feature, and every executor holds a full copy.
_MAX_WEIGHTS = 1 << 25


def has_category() -> Column:
    return coalesce("video_category_id", lit("")) != ""


def is_training_video(published_before: date) -> Column:
    """Flag labelled videos published before the cutoff; newer ones are held out for testing. Never null."""
    return has_category() & (
        col("ts_video_published") < utc_day_start(published_before)
    ).eqNullSafe(True)


def train_category_model(
    training_videos: DataFrame, features: int = NUM_FEATURES
) -> PipelineModel | None:
    """Fit a model on labelled videos with the given number of hashed ``features``. Return ``None`` for empty input."""
    # Order by descending frequency so the majority class wins ties, e.g. for a video with no known terms.
    category_counts = (
        training_videos.groupBy("video_category_id")
        .count()
        .orderBy(desc("count"), "video_category_id")
    )
    categories = [row[0] for row in category_counts.take(_MAX_WEIGHTS // features + 1)]
    if not categories:
        return None
    if len(categories) * features > _MAX_WEIGHTS:
        raise ValueError(
            f"{len(categories)} categories or more need fewer features than {features}"
        )

    hashing_tf = HashingTF(
        inputCol="_terms", outputCol="features", numFeatures=features, binary=True
    )
    label_indexer = StringIndexerModel.from_labels(
        categories, inputCol="video_category_id", outputCol="label"
    )
    examples = training_videos.select(
        "video_category_id", extract_video_terms().alias("_terms")
    )
    naive_bayes = NaiveBayes(
        modelType="complement", rawPredictionCol="", probabilityCol=""
    )
    classifier = naive_bayes.fit(
        hashing_tf.transform(label_indexer.transform(examples))
    )
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted_category", labels=categories
    )
    return PipelineModel([hashing_tf, classifier, label_converter])


def predict_categories(videos: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Return ``video_id``, ``stored_category`` and ``predicted_category`` (null if ``model`` is ``None``)."""
    columns = ["video_id", col("video_category_id").alias("stored_category")]
    if model is None:
        return videos.select(
            *columns, lit(None).cast("string").alias("predicted_category")
        )
    predictions = model.transform(
        videos.select(*columns, extract_video_terms().alias("_terms"))
    )
    return predictions.select("video_id", "stored_category", "predicted_category")


def category_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of ``videos`` that have a stored category and the ``accuracy`` on them."""
    is_correct = col("predicted_category").eqNullSafe(col("stored_category"))
    return predictions.filter(col("stored_category") != "").agg(
        count("*").alias("videos"), avg(is_correct.cast("double")).alias("accuracy")
    )
