"""Quality rules: two fixed thresholds, plus thresholds learned by boosted trees under monotonic constraints.

The constraints make the trees behave like hand-written rules. More symbols, uppercase text or repetition can never
raise a document's score, even far outside the range of the training data.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from emptychair.llm.boosted_trees import BoostingParams
from emptychair.llm.corpus import document_id
from emptychair.llm.document_statistics import COUNT_COLUMNS
from emptychair.llm.quality_classifier import (
    TRAINING_ROWS,
    QualityModel,
    train_quality_model,
)

MONOTONE_CONSTRAINTS = {
    "symbol_share": -1,
    "upper_share": -1,
    "digit_share": -1,
    "exclamation_share": -1,
    "bracket_share": -1,
    "long_word_share": -1,
    "duplicate_line_share": -1,
    "repeat_word_share": -1,
    "letter_share": 1,
    "finished_line_share": 1,
}


def learn_rules(
    docs: DataFrame,
    labels: DataFrame,
    constraints: Mapping[str, int] = MONOTONE_CONSTRAINTS,
    training_rows: int = TRAINING_ROWS,
) -> QualityModel:
    """Fit shallow trees under monotonic ``constraints`` to the ``quality`` of at most ``training_rows`` labelled documents."""
    params = BoostingParams(depth=3)
    return train_quality_model(
        docs, labels, training_rows=training_rows, monotone=constraints, settings=params
    )


def apply_rules(
    docs: DataFrame,
    model: QualityModel,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    min_score: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, the text counts, ``base_failed``, ``kept`` and ``score`` for each row.

    The counts come from :func:`document_statistics.compute_text_statistics`. ``base_failed`` is true if the text has
    fewer than ``min_words`` words (including empty text) or more than ``max_repeat_percent`` of its words are in
    repeated windows. ``kept`` is true if the text passes both checks and scores at least ``min_score``.
    """
    scored = docs.select(document_id(), model.assessment().alias("found")).select(
        "doc_id", "found.*"
    )
    base_failed = expr(
        f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    )
    passed = ~base_failed & (col("score") >= min_score)
    return scored.select(
        "doc_id",
        *COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        passed.alias("kept"),
        "score",
    )
