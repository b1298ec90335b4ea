"""Model families, each with a training function, default hyperparameters and a search grid."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import product
from typing import Any

from pyspark.ml import Estimator

from emptychair.functions.draws import DEFAULT_SEED
from emptychair.ml import boosting, builtin, linear, networks
from emptychair.ml.data import FitSpec, TrainingData
from emptychair.ml.models import ArrayModel, NoShowModel
from emptychair.ml.scorers import Prior


@dataclass(frozen=True)
class Family:
    """A model family. Use ``dataclasses.replace`` to override its defaults or grid.

    Attributes:
        ignores: Maps a (hyperparameter, value) pair to the hyperparameters that have no effect under it.
    """

    name: str
    train: Callable[[TrainingData, Sequence[FitSpec], int], Sequence[NoShowModel]]
    defaults: Mapping[str, Any]
    grid: Mapping[str, Sequence[Any]]
    classes_needed: int = 2
    ignores: Mapping[tuple[str, Any], Sequence[str]] = field(default_factory=dict)

    @classmethod
    def of_estimator(
        cls, name: str, estimator: Estimator, grid: Mapping[str, Sequence[Any]]
    ) -> Family:
        """Create a family from any ``pyspark.ml`` classifier, with a grid keyed by its param names."""
        return cls(
            name,
            partial(builtin.train_each, builtin.make_estimator_setup(estimator)),
            {},
            grid,
        )

    def fit_all(
        self, data: TrainingData, fits: Sequence[FitSpec], seed: int = DEFAULT_SEED
    ) -> list[NoShowModel | None]:
        """Train one model per fit, returning None for fits with too few classes. Omitted settings use their defaults."""
        unknown = {name for fit in fits for name in fit.settings} - {
            *self.defaults,
            *self.grid,
        }
        if unknown:
            raise ValueError(f"{self.name} has no setting {', '.join(sorted(unknown))}")
        is_trainable = [
            (data.class_sizes(fit.parts) > 0).sum() >= self.classes_needed
            for fit in fits
        ]
        resolved_fits = [
            FitSpec({**self.defaults, **fit.settings}, fit.parts)
            for fit, ok in zip(fits, is_trainable)
            if ok
        ]
        models = iter(self.train(data, resolved_fits, seed) if resolved_fits else ())
        return [next(models) if ok else None for ok in is_trainable]

    def fit(
        self, data: TrainingData, seed: int = DEFAULT_SEED, **settings: Any
    ) -> NoShowModel | None:
        """Train a single model on data that is not split into parts."""
        return self.fit_all(data, [FitSpec(settings)], seed)[0]

    def candidates(self, count: int, seed: int = DEFAULT_SEED) -> list[dict[str, Any]]:
        """Randomly sample up to ``count`` grid points, after deduplicating those that define the same model."""
        points = []
        for values in product(*self.grid.values()):
            settings = {**self.defaults, **dict(zip(self.grid, values))}
            ignored = {
                param
                for (name, value), params in self.ignores.items()
                if settings[name] == value
                for param in params
            }
            if (
                point := {
                    name: settings[name] for name in self.grid if name not in ignored
                }
            ) not in points:
                points.append(point)
        return (
            points
            if len(points) <= count
            else random.Random(seed).sample(points, count)
        )


def _train_baseline(
    data: TrainingData, fits: Sequence[FitSpec], seed: int
) -> list[NoShowModel]:
    return [
        ArrayModel(Prior(sizes[1] / sizes.sum()))
        for sizes in (data.class_sizes(fit.parts) for fit in fits)
    ]


BASELINE = Family("baseline", _train_baseline, {}, {}, classes_needed=1)

# Default hyperparameters and search grids.
_BOOLEAN_GRID = (True, False)
_ENSEMBLE_SIZES = (10, 50, 100, 200, 500, 1000, 1200, 1400, 1600, 1800)
_BOOSTING_ROUNDS = (50, 100, 200, 300, 500, 750, 1000)
_LEARNING_RATES = (0.01, 0.05, 0.1, 0.2)
_SVM_C = (1.0, 10.0, 100.0, 1000.0)
_SVM_GAMMA = (1.0, 0.1, 0.001, 0.0001)
_SVM_DEFAULTS = {"c": 1.0, "kernel": "linear", "gamma": 0.1, "landmarks": 256}
_FOREST_DEFAULTS = {"depth": 10, "features": "sqrt", "leaf_size": 1, "bootstrap": True}

LOGISTIC = Family(
    "logistic",
    linear.train_logistic,
    {"c": 1.0},
    {"c": [float(f"1e{n}") for n in range(-5, 6)]},
)
SVM = Family(
    "svm",
    linear.train_svm,
    _SVM_DEFAULTS,
    {"c": _SVM_C, "gamma": _SVM_GAMMA, "kernel": ("linear", "rbf")},
    ignores={("kernel", "linear"): ("gamma",)},
)
SVM_LINEAR = Family("svm_linear", linear.train_svm, _SVM_DEFAULTS, {"c": _SVM_C})
SVM_RBF = Family(
    "svm_rbf",
    linear.train_svm,
    {**_SVM_DEFAULTS, "kernel": "rbf"},
    {"c": _SVM_C, "gamma": _SVM_GAMMA},
)
MLP = Family(
    "mlp",
    networks.train_networks,
    {"hidden": [100], "solver": "l-bfgs", "passes": 40},
    {
        "hidden": ([50, 50, 50], [50, 100, 50], [100]),
        "solver": ("gd", "l-bfgs"),
        "passes": (40, 200),
    },
)
RANDOM_FOREST = Family(
    "random_forest",
    partial(builtin.train_forests, builtin.random_forest),
    {**_FOREST_DEFAULTS, "trees": 200},
    {
        "trees": range(200, 2001, 200),
        "depth": (10, 20, 30),
        "features": ("log2", "sqrt"),
        "leaf_size": (1, 2, 4),
        "bootstrap": _BOOLEAN_GRID,
    },
)
BALANCED_FOREST = Family(
    "balanced_forest",
    partial(builtin.train_forests, builtin.balanced_forest),
    {**_FOREST_DEFAULTS, "trees": 100, "class_weights": False},
    {
        "trees": (100, 200, 500, 1000, 1200, 1400, 1600, 1800),
        "depth": (10, 30),
        "features": ("sqrt", "log2", "all"),
        "leaf_size": (1, 2, 4),
        "class_weights": _BOOLEAN_GRID,
        "bootstrap": _BOOLEAN_GRID,
    },
)
BALANCED_BAGGING = Family(
    "balanced_bagging",
    partial(builtin.train_forests, builtin.balanced_bagging),
    {"trees": 10, "bootstrap": True, "bootstrap_features": False},
    {
        "trees": _ENSEMBLE_SIZES,
        "bootstrap": _BOOLEAN_GRID,
        "bootstrap_features": _BOOLEAN_GRID,
    },
)
ADABOOST = Family(
    "adaboost",
    boosting.train_adaboost,
    {"rounds": 50, "rate": 0.2},
    {"rounds": _BOOSTING_ROUNDS, "rate": _LEARNING_RATES},
)
RUSBOOST = Family(
    "rusboost",
    boosting.train_rusboost,
    {"rounds": 50, "rate": 1.0, "replacement": False},
    {"rounds": (50, 100, 400, *range(800, 2001, 200)), "replacement": _BOOLEAN_GRID},
)
EASY_ENSEMBLE = Family(
    "easy_ensemble",
    boosting.train_easy_ensemble,
    {"members": 10, "rounds": 50, "rate": 1.0, "replacement": False},
    {"members": _ENSEMBLE_SIZES, "replacement": _BOOLEAN_GRID},
)
GRADIENT_BOOSTING = Family(
    "gradient_boosting",
    builtin.train_gradient_boosting,
    {
        "booster": "tree",
        "rounds": 50,
        "depth": 4,
        "rate": 0.1,
        "subsample": 0.75,
        "positive_weight": 4,
    },
    {
        "booster": ("linear", "tree"),
        "rounds": _BOOSTING_ROUNDS,
        "depth": (2, 4, 6, 8, 10, 30),
        "rate": (*_LEARNING_RATES, 0.3),
        "subsample": (0.3, 0.5, 0.75, 1.0),
        "positive_weight": (3, 4, 5),
    },
    ignores={("booster", "linear"): ("rounds", "depth", "rate", "subsample")},
)

# The ten families evaluated in a full study.
ALL_FAMILIES = (
    LOGISTIC,
    RANDOM_FOREST,
    MLP,
    SVM,
    RUSBOOST,
    BALANCED_FOREST,
    BALANCED_BAGGING,
    EASY_ENSEMBLE,
    ADABOOST,
    GRADIENT_BOOSTING,
)
_FAMILIES_BY_NAME = {
    family.name: family for family in (*ALL_FAMILIES, SVM_LINEAR, SVM_RBF, BASELINE)
}


def resolve_families(families: Iterable[Family | str]) -> list[Family]:
    """Resolve built-in family names to ``Family`` instances, passing existing instances through."""
    families = list(families)
    unknown = [
        family
        for family in families
        if isinstance(family, str) and family not in _FAMILIES_BY_NAME
    ]
    if unknown:
        raise ValueError(
            f"Unknown model family {', '.join(unknown)}; choose from {', '.join(_FAMILIES_BY_NAME)}"
        )
    return [
        _FAMILIES_BY_NAME[family] if isinstance(family, str) else family
        for family in families
    ]
