"""Fitted models. Each is a ``pyspark.ml`` model that adds ``prediction`` and ``p1`` to a DataFrame of feature vectors."""

from __future__ import annotations

import json
from abc import abstractmethod
from collections.abc import Sequence
from pkgutil import resolve_name
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, when

from emptychair.functions.vectors import VECTOR_COLUMNS, to_ml_vector
from emptychair.ml.scorers import SCORERS, Scorer
from emptychair.sources.files import read_json, write_text
from emptychair.sparse import SparseRows
from emptychair.workspace import map_concurrently

# Where Spark looks for the class of a saved stage.
_METADATA_PATH = "metadata/part-00000"


def _class_name(instance: object) -> str:
    return f"{type(instance).__module__}.{type(instance).__name__}"


def _without_summary(member: Model) -> Model:
    """Drop the training summary. It references the session, which is not serialisable once it has observed a metric."""
    if getattr(member, "hasSummary", False):
        member._java_obj.setSummary(SparkSession.active()._jvm.scala.Option.empty())
    return member


class NoShowModel(Model, MLWritable, MLReadable):
    """A model that is saved and loaded like any other stage, alone or inside a ``PipelineModel``."""

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()

    @abstractmethod
    def export_state(self, spark: SparkSession, path: str) -> dict[str, Any]:
        """Return the model state as a JSON-serialisable dict. Large components are saved under ``path`` instead."""

    @classmethod
    @abstractmethod
    def from_state(
        cls, spark: SparkSession, path: str, state: dict[str, Any]
    ) -> NoShowModel:
        """Restore a model from the output of :meth:`export_state`."""


class ArrayModel(NoShowModel):
    """A model whose ``scorer`` processes Arrow batches with NumPy."""

    def __init__(self, scorer: Scorer):
        super().__init__()
        self.scorer = scorer

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scorer = self.scorer

        def score_batch(slots: pa.Array, amounts: pa.Array) -> pa.Array:
            return pa.record_batch(
                scorer.score(SparseRows.of(slots, amounts))
            ).to_struct_array()

        output_schema = ", ".join(
            ["prediction int", *[f"{name} double" for name in ("p1", *scorer.details)]]
        )
        scored_df = dataset.withColumn(
            "_scores", arrow_udf(score_batch, output_schema)(*VECTOR_COLUMNS)
        )
        return scored_df.select("*", "_scores.*").drop("_scores")

    def export_state(self, spark: SparkSession, path: str) -> dict[str, Any]:
        scorer_params = {
            name: np.asarray(value).tolist()
            for name, value in vars(self.scorer).items()
        }
        return {"scorer": type(self.scorer).__name__, "numbers": scorer_params}

    @classmethod
    def from_state(
        cls, spark: SparkSession, path: str, state: dict[str, Any]
    ) -> ArrayModel:
        scorer_params = {
            name: np.array(value)[()] for name, value in state["numbers"].items()
        }
        return cls(SCORERS[state["scorer"]](**scorer_params))


class ClassifierModel(NoShowModel):
    """A weighted ensemble of ``pyspark.ml`` classifiers on ``width`` features. ``p1`` is null if they lack probabilities."""

    def __init__(self, members: Sequence[Model], weights: Sequence[int], width: int):
        super().__init__()
        self.members = list(map(_without_summary, members))
        self.weights = weights
        self.width = width

    def _transform(self, dataset: DataFrame) -> DataFrame:
        has_probability = self.members[0].hasParam("probabilityCol")
        member_score = (
            vector_to_array(col("probability"))[1]
            if has_probability
            else col("prediction")
        )
        scored_df = dataset.withColumns(
            {"features": to_ml_vector(self.width), "_total": lit(0.0)}
        )
        for member, weight in zip(self.members, self.weights):
            total = col("_total") + weight * member_score
            scored_df = (
                member.transform(scored_df)
                .withColumn("_total", total)
                .select(*scored_df.columns)
            )
        mean = col("_total") / sum(self.weights)
        output_cols = {
            "prediction": (mean > 0.5).cast("int"),
            "p1": when(lit(has_probability), mean),
        }
        return scored_df.withColumns(output_cols).drop("features", "_total")

    def export_state(self, spark: SparkSession, path: str) -> dict[str, Any]:
        map_concurrently(
            spark,
            lambda index: self.members[index].save(f"{path}/{index}"),
            range(len(self.members)),
        )
        return {
            "members": list(map(_class_name, self.members)),
            "weights": self.weights,
            "width": self.width,
        }

    @classmethod
    def from_state(
        cls, spark: SparkSession, path: str, state: dict[str, Any]
    ) -> ClassifierModel:
        model_classes = list(map(resolve_name, state["members"]))
        members = map_concurrently(
            spark,
            lambda index: model_classes[index].load(f"{path}/{index}"),
            range(len(model_classes)),
        )
        return cls(members, state["weights"], state["width"])


class _ModelWriter(MLWriter):
    def __init__(self, model: NoShowModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        metadata = {
            "class": _class_name(self.model),
            "state": self.model.export_state(self.sparkSession, path),
        }
        write_text(self.sparkSession, f"{path}/{_METADATA_PATH}", json.dumps(metadata))


class _ModelReader(MLReader):
    def load(self, path: str) -> NoShowModel:
        return load_model(self.sparkSession, path)


def save_model(model: NoShowModel, path: str) -> None:
    """Save a model, overwriting any existing model at ``path``."""
    model.write().overwrite().save(path)


def load_model(spark: SparkSession, path: str) -> NoShowModel:
    """Load a saved model of any family."""
    metadata = read_json(spark, f"{path}/{_METADATA_PATH}")
    return resolve_name(metadata["class"]).from_state(spark, path, metadata["state"])
