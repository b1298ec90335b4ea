"""A quality classifier using histogram gradient-boosted trees, with text statistics as its only features."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col

from emptychair.functions.draws import DEFAULT_SEED, uniform
from emptychair.llm.arrays import lists, column_to_numpy
from emptychair.llm.boosted_trees import BoostingParams, Forest, fit_forest
from emptychair.llm.corpus import document_id, text_or_empty
from emptychair.llm.document_statistics import (
    COUNT_COLUMNS,
    FEATURES,
    compute_text_statistics,
)
from emptychair.llm.memory import use_small_batches
from emptychair.llm.texts import iter_slices
from emptychair.operators.frames import require_columns
from emptychair.sources.files import read_json, write_json

TRAINING_ROWS = 50_000
THRESHOLD = 0.3


def _apply_text_udf(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(rows["text"])
                for rows in iter_slices([pa.record_batch({"text": texts})])
            ]
        )

    return arrow_udf(apply_in_slices, return_type)(text_or_empty())


def _extract_features(texts: pa.Array) -> pa.Array:
    return lists(
        compute_text_statistics(texts)[1].ravel(),
        len(FEATURES) * np.arange(len(texts) + 1),
    )


@dataclass(frozen=True)
class QualityModel:
    """A fitted forest. It is a few kilobytes and is serialized with the tasks, so scoring needs no shuffle."""

    forest: Forest

    def assessment(self) -> Column:
        """Return a struct column with the counts for ``text`` and its ``score``, the probability of good quality."""
        forest = self.forest

        def score_texts(texts: pa.Array) -> pa.Array:
            counts, features = compute_text_statistics(texts)
            return pa.record_batch(
                {**counts, "score": forest.probabilities(features)}
            ).to_struct_array()

        return _apply_text_udf(
            score_texts,
            ", ".join([*(f"{name} long" for name in COUNT_COLUMNS), "score double"]),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single JSON document."""
        write_json(spark, path, {"features": FEATURES, **self.forest.to_document()})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        """Load a saved model."""
        document = read_json(spark, path)
        if tuple(document["features"]) != FEATURES:
            raise ValueError(f"The model at {path} was fitted to other statistics")
        return cls(Forest.from_document(document))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    training_rows: int = TRAINING_ROWS,
    monotone: Mapping[str, int] | None = None,
    settings: BoostingParams | None = None,
    seed: int = DEFAULT_SEED,
) -> QualityModel:
    """Train on a uniform sample of at most ``training_rows`` documents labelled 0 or 1 in ``labels``.

    Null labels and labels for unknown ids are ignored, and multiple labels for one id are averaged. Rows with the same
    id yield one training example. With no examples, every text scores 0.5. ``monotone`` maps feature names to monotonic
    constraints on the score: non-decreasing (1) or non-increasing (-1).
    """
    require_columns(docs, ["doc_id", "text"], "documents")
    require_columns(labels, ["doc_id", label], "labels")
    use_small_batches(docs.sparkSession)
    monotone = monotone or {}
    if unknown := monotone.keys() - set(FEATURES):
        raise ValueError(f"No such features: {', '.join(sorted(unknown))}")
    texts = docs.select(document_id(), "text")
    valid_labels = labels.select(
        document_id(), col(label).cast("double").alias("label")
    ).filter("label IN (0, 1)")
    doc_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .join(texts.select("doc_id"), "doc_id", "semi")
    )
    sample_key = uniform(seed, "training", "doc_id")
    # Downsample first so that each task does not send a full sample's worth of rows to the global limit.
    downsampled = doc_labels.filter(
        sample_key * doc_labels.count() < 1.1 * training_rows + 100
    )
    sample = downsampled.orderBy(sample_key, "doc_id").limit(training_rows)
    features_df = texts.join(broadcast(sample), "doc_id").withColumn(
        "text", _apply_text_udf(_extract_features, "array<double>")
    )
    examples = (
        features_df.groupBy("doc_id", "label")
        .agg(F.max("text").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    feature_matrix = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    constraints = [monotone.get(name, 0) for name in FEATURES]
    return QualityModel(
        fit_forest(
            feature_matrix, column_to_numpy(examples, "label"), constraints, settings
        )
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``, else 0) for each row.

    Empty texts are scored like any other, with all statistics equal to zero.
    """
    scored = docs.select(document_id(), model.assessment()["score"].alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``threshold``, preserving all columns."""
    return docs.filter(model.assessment()["score"] >= threshold)
