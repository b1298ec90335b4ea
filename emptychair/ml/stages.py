"""Standard ``pyspark.ml`` wrappers for the model families and reminder metrics, for use in a ``Pipeline``."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasSeed
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from emptychair.functions.draws import DEFAULT_SEED
from emptychair.functions.metrics import metric_column
from emptychair.ml.data import TrainingData
from emptychair.ml.families import resolve_families
from emptychair.operators.evaluation import (
    as_predictions,
    compute_confusion_counts,
    confusion_and_auc,
)

_SMALLER_IS_BETTER = ("fpr", "fnr", "fdr", "calls_p", "nsp_f_p")


class NoShowClassifier(
    Estimator, HasSeed, DefaultParamsWritable, DefaultParamsReadable
):
    """Fits a built-in model family to a DataFrame with ``no_show``, ``slots`` and ``amounts`` columns."""

    family = Param(
        Params._dummy(),
        "family",
        "The name of the model family.",
        TypeConverters.toString,
    )
    width = Param(
        Params._dummy(), "width", "The length of a vector.", TypeConverters.toInt
    )
    identity = Param(
        Params._dummy(),
        "identity",
        "Columns that identify a case.",
        TypeConverters.toListString,
    )
    settings = Param(
        Params._dummy(),
        "settings",
        "Settings that differ from the family's usual ones.",
    )

    def __init__(
        self,
        family: str = "logistic",
        width: int | None = None,
        identity: Sequence[str] = ("row_id",),
        seed: int = DEFAULT_SEED,
        **settings: Any,
    ):
        super().__init__()
        self._set(
            family=family,
            width=width,
            identity=list(identity),
            seed=seed,
            settings=settings,
        )

    def _fit(self, dataset: DataFrame) -> Model:
        (family,) = resolve_families([self.getOrDefault(self.family)])
        with TrainingData(
            dataset, self.getOrDefault(self.width), self.getOrDefault(self.identity)
        ) as data:
            model = family.fit(data, self.getSeed(), **self.getOrDefault(self.settings))
        if model is None:
            raise ValueError("The training cases lack a class")
        return model


class ReminderEvaluator(Evaluator, DefaultParamsWritable, DefaultParamsReadable):
    """Evaluates predictions with ``roc_auc`` or any metric in ``functions.metrics``. Undefined metrics return NaN."""

    metricName = Param(
        Params._dummy(),
        "metricName",
        "The name of the metric.",
        TypeConverters.toString,
    )

    def __init__(self, metricName: str = "cost_effectiveness"):
        super().__init__()
        self._set(metricName=metricName)

    def _evaluate(self, dataset: DataFrame) -> float:
        metric_name = self.getOrDefault(self.metricName)
        predictions = as_predictions(dataset)
        if metric_name == "roc_auc":
            (score,) = confusion_and_auc(predictions, []).select(metric_name).first()
        else:
            (score,) = (
                compute_confusion_counts(predictions, [])
                .select(metric_column(metric_name))
                .first()
            )
        return float("nan") if score is None else score

    def isLargerBetter(self) -> bool:
        return self.getOrDefault(self.metricName) not in _SMALLER_IS_BETTER
