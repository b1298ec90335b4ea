"""Classification metrics as expressions over the confusion matrix counts ``tp``, ``fp``, ``fn`` and ``tn``.

A no-show is the positive class and a predicted no-show gets a reminder call. A rate with a zero denominator is
null, except for per-class precision, recall and F-scores, which are 0 by convention.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, expr

CONFUSION_COUNTS = ("tp", "fp", "fn", "tn")

_TOTAL = "tp + fp + fn + tn"


def _rate(numerator: str, denominator: str) -> str:
    return f"try_divide({numerator}, {denominator})"


def _rate_or_zero(numerator: str, denominator: str) -> str:
    return f"coalesce({_rate(numerator, denominator)}, 0D)"


def _class_metric_formulas(tp: str, fp: str, fn: str) -> dict[str, str]:
    return {
        "class_precision": _rate_or_zero(tp, f"{tp} + {fp}"),
        "class_recall": _rate_or_zero(tp, f"{tp} + {fn}"),
        "f1": _rate_or_zero(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
    }


_ATTENDED = _class_metric_formulas("tn", "fn", "fp")
_MISSED = _class_metric_formulas("tp", "fp", "fn")
_MACRO = {name: f"({_ATTENDED[name]} + {_MISSED[name]}) / 2" for name in _MISSED}
_WEIGHTED = {
    name: _rate(f"{_ATTENDED[name]} * (tn + fp) + {_MISSED[name]} * (tp + fn)", _TOTAL)
    for name in _MISSED
}
_RECALL = _rate("tp", "tp + fn")
_SPECIFICITY = _rate("tn", "tn + fp")
_CALLS = _rate("tp + fp", _TOTAL)

METRIC_FORMULAS = {
    "tpr": _RECALL,
    "tnr": _SPECIFICITY,
    "ppv": _rate("tp", "tp + fp"),
    "npv": _rate("tn", "tn + fn"),
    "fpr": _rate("fp", "fp + tn"),
    "fnr": _rate("fn", "tp + fn"),
    "fdr": _rate("fp", "tp + fp"),
    "accuracy": _rate("tp + tn", _TOTAL),
    "f1": _MISSED["f1"],
    "f2": _rate_or_zero("5 * tp", "5 * tp + 4 * fn + fp"),
    "f1_weighted": _WEIGHTED["f1"],
    "precision_weighted": _WEIGHTED["class_precision"],
    "recall_weighted": _WEIGHTED["class_recall"],
    "geometric_mean": f"sqrt({_RECALL} * {_SPECIFICITY})",
    # No-show rate before reminders, call rate, and residual no-show rate assuming every call is effective.
    "nsp_i_p": _rate("tp + fn", _TOTAL),
    "calls_p": _CALLS,
    "nsp_f_p": _rate("fn", _TOTAL),
    "reduction_p": _RECALL,
    "cost_effectiveness": f"{_RECALL} * (1 - {_CALLS})",
    "cost_effectiveness_2": _rate(_RECALL, _CALLS),
}


def metric_column(name: str) -> Column:
    """Return the column expression for the named metric."""
    if name not in METRIC_FORMULAS:
        raise ValueError(
            f"Unknown metric {name!r}; choose from {', '.join(METRIC_FORMULAS)}"
        )
    return expr(METRIC_FORMULAS[name])


def metric_columns(*names: str) -> list[Column]:
    """Return a column expression for each metric, aliased to its name."""
    return [metric_column(name).alias(name) for name in names]


def classification_report_entries() -> Column:
    """Build an array of precision, recall, F1 and support per class, plus macro and weighted averages."""
    entries = {
        "0": (_ATTENDED, "tn + fp"),
        "1": (_MISSED, "tp + fn"),
        "macro avg": (_MACRO, _TOTAL),
        "weighted avg": (_WEIGHTED, _TOTAL),
    }
    structs = []
    for entry, (formulas, support) in entries.items():
        metric_fields = ", ".join(
            f"{formula} AS {name}" for name, formula in formulas.items()
        )
        structs.append(
            expr(f"struct('{entry}' AS entry, {metric_fields}, {support} AS support)")
        )
    return array(*structs)
