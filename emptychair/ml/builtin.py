"""Train classifiers from hyperparameters: random forests, bagged trees and ``pyspark.ml`` estimators."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from typing import Any

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from emptychair.ml.data import FitSpec, TrainingData
from emptychair.ml.forests import Grove, grow_forests
from emptychair.ml.gradients import train_boosted_trees
from emptychair.ml.linear import train_logistic
from emptychair.ml.models import ClassifierModel, NoShowModel
from emptychair.ml.trees import TreeParams
from emptychair.workspace import CONCURRENT_ACTIONS, map_concurrently

# The maximum tree depth that Spark supports.
MAX_TREE_DEPTH = 30

# A forest is trained as several sub-forests (see ``Grove``).
MOST_TREES_PER_GROVE = 50

# Spark's GBT stores a dense row per sample. Above this many matrix entries, trees are trained on sparse vectors.
# The two only differ on exactly tied splits, e.g. in tiny nodes, where Spark's choice depends on rounding error.
MOST_DENSE_CELLS = 50_000_000

# Expected fraction of the features that appear in a bootstrap sample.
_BOOTSTRAPPED_FEATURES = "0.632"

# A linear booster run to convergence is a logistic regression with almost no regularization.
_LINEAR_BOOSTER_C = 1e5

# Maps a fit's rows, class sizes, settings and seed to an estimator and its training DataFrame.
Setup = Callable[
    [DataFrame, Sequence[int], Mapping[str, Any], int], tuple[Estimator, DataFrame]
]

# Maps a fit's class sizes and settings to forest settings, per-class sampling rates and class weights.
Design = Callable[
    [np.ndarray, Mapping[str, Any]], tuple[Mapping[str, Any], np.ndarray, np.ndarray]
]


def train_each(
    setup: Setup, data: TrainingData, fits: Sequence[FitSpec], seed: int
) -> list[ClassifierModel]:
    """Train a few fits concurrently, each as a distributed job on the same cached rows."""
    unique_fits = {repr(fit): fit for fit in fits}

    def train(fit: FitSpec) -> Any:
        n_partitions = data.tasks_each(
            side_by_side=min(len(unique_fits), CONCURRENT_ACTIONS)
        )
        train_df = data.ml_rows.filter(col("part").isin(*fit.parts)).coalesce(
            n_partitions
        )
        estimator, prepared_df = setup(
            train_df, data.class_sizes(fit.parts).tolist(), fit.settings, seed
        )
        return estimator.fit(prepared_df)

    models = dict(
        zip(unique_fits, map_concurrently(data.spark, train, unique_fits.values()))
    )
    return [ClassifierModel([models[repr(fit)]], [1], data.width) for fit in fits]


def _with_class_weights(rows: DataFrame, attended: float, missed: float) -> DataFrame:
    """Add class weights, rounded to binary fractions so sums are exact and split ties break deterministically."""
    attended, missed = (round(weight * 2**16) / 2**16 for weight in (attended, missed))
    return rows.withColumn(
        "weight", when(col("label") == 1, missed).otherwise(attended)
    )


def _get_depth(settings: Mapping[str, Any]) -> int:
    if settings["depth"] not in range(MAX_TREE_DEPTH + 1):
        raise ValueError(
            f"depth must be from 0 to {MAX_TREE_DEPTH}, not {settings['depth']}"
        )
    return settings["depth"]


def _features_per_split(strategy: str, width: int) -> int:
    """Resolve a feature subset strategy (name, integer or fraction) to a feature count, as ``pyspark.ml`` does."""
    presets = {
        "all": width,
        "auto": width**0.5,
        "sqrt": width**0.5,
        "log2": math.log2(width),
        "onethird": width / 3,
    }
    if (text := str(strategy).lower()) in presets:
        return max(math.ceil(presets[text]), 1)
    if float(text) <= 0 or (float(text) > 1 and not text.isdigit()):
        raise ValueError(
            f"features must be one of {', '.join(presets)}, a count or a share, not {strategy}"
        )
    return min(int(text), width) if text.isdigit() else math.ceil(float(text) * width)


def train_forests(
    design: Design, data: TrainingData, fits: Sequence[FitSpec], seed: int
) -> list[NoShowModel]:
    """Train all fits in shared passes over the data. Forests differing only in tree count reuse common sub-forests."""

    def plan_subforests(fit: FitSpec) -> list[Grove]:
        settings, sampling_rates, class_weights = design(
            data.class_sizes(fit.parts), fit.settings
        )
        if min(settings["trees"], settings["leaf_size"]) < 1:
            raise ValueError("trees and leaf_size must be at least 1")
        max_features = _features_per_split(settings["features"], data.width)
        tree_params = TreeParams(
            _get_depth(settings),
            max_features,
            settings["leaf_size"],
            tuple(class_weights),
        )
        n_subforests = math.ceil(settings["trees"] / MOST_TREES_PER_GROVE)
        sampling_args = fit.parts, tuple(sampling_rates), settings["bootstrap"]
        return [
            Grove(
                (settings["trees"] + i) // n_subforests,
                tree_params,
                *sampling_args,
                (seed, i),
            )
            for i in range(n_subforests)
        ]

    return grow_forests(data, list(map(plan_subforests, fits)))


def random_forest(
    sizes: np.ndarray, settings: Mapping[str, Any]
) -> tuple[Mapping[str, Any], np.ndarray, np.ndarray]:
    """Configure a random forest with balanced class weights, giving each class half the total weight."""
    return settings, np.ones(2), sizes.sum() / (2 * sizes)


def balanced_forest(
    sizes: np.ndarray, settings: Mapping[str, Any]
) -> tuple[Mapping[str, Any], np.ndarray, np.ndarray]:
    """Configure a forest whose trees sample each class to the minority class size on average (Chen et al. 2004).

    With ``class_weights``, the sampled rows also get the weights from :func:`random_forest`, which biases the forest
    towards the minority class.
    """
    return (
        settings,
        sizes.min() / sizes,
        sizes.sum() / (2 * sizes) if settings["class_weights"] else np.ones(2),
    )


def balanced_bagging(
    sizes: np.ndarray, settings: Mapping[str, Any]
) -> tuple[Mapping[str, Any], np.ndarray, np.ndarray]:
    """Configure fully grown trees on balanced samples: a balanced forest whose splits may use every feature."""
    forest_settings = {
        "trees": settings["trees"],
        "depth": MAX_TREE_DEPTH,
        "leaf_size": 1,
        "features": _BOOTSTRAPPED_FEATURES if settings["bootstrap_features"] else "all",
        "bootstrap": settings["bootstrap"],
        "class_weights": False,
    }
    return balanced_forest(sizes, forest_settings)


def boosted_trees(
    rows: DataFrame, sizes: Sequence[int], settings: Mapping[str, Any], seed: int
) -> tuple[Estimator, DataFrame]:
    """Configure gradient-boosted trees with log loss, weighting no-shows by ``positive_weight``."""
    estimator = GBTClassifier(
        maxIter=settings["rounds"],
        maxDepth=_get_depth(settings),
        stepSize=settings["rate"],
        subsamplingRate=settings["subsample"],
        weightCol="weight",
        seed=seed,
    )
    return estimator, _with_class_weights(rows, 1, settings["positive_weight"])


def make_estimator_setup(estimator: Estimator) -> Setup:
    """Create a setup function for a user-supplied classifier, with settings keyed by its param names."""

    def setup(
        rows: DataFrame, sizes: Sequence[int], settings: Mapping[str, Any], seed: int
    ) -> tuple[Estimator, DataFrame]:
        params = {"seed": seed, **settings} if estimator.hasParam("seed") else settings
        return (
            estimator.copy(
                {estimator.getParam(name): value for name, value in params.items()}
            ),
            rows,
        )

    return setup


def train_gradient_boosting(
    data: TrainingData, fits: Sequence[FitSpec], seed: int
) -> list[NoShowModel]:
    """Train gradient boosting models with ``booster`` set to ``tree`` or ``linear``."""
    tree_fits = [fit for fit in fits if fit.settings["booster"] == "tree"]
    linear_fits = [
        FitSpec({**fit.settings, "c": _LINEAR_BOOSTER_C}, fit.parts)
        for fit in fits
        if fit not in tree_fits
    ]
    for fit in tree_fits:
        _get_depth(fit.settings)
    use_sparse = any(
        data.class_sizes(fit.parts).sum() * data.width > MOST_DENSE_CELLS
        for fit in tree_fits
    )
    tree_models = (
        train_boosted_trees(data, tree_fits, seed)
        if use_sparse
        else train_each(boosted_trees, data, tree_fits, seed)
    )
    models = {
        "tree": iter(tree_models),
        "linear": iter(train_logistic(data, linear_fits, seed)),
    }
    return [next(models[fit.settings["booster"]]) for fit in fits]
