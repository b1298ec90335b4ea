"""Temperature mixing: upsample small sources within a token budget.

A source's weight is its share of the tokens raised to an exponent: 1 keeps the natural mixture and 0 makes it uniform.
Its quota of the budget is then filled with blocks of documents, reshuffling the block order for every epoch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, lit

from emptychair.functions.draws import DEFAULT_SEED, choice, uniform
from emptychair.llm.corpus import Corpus
from emptychair.llm.texts import Texts, is_not_space, iter_slices
from emptychair.operators.frames import measure_and_hint, null_safe_join
from emptychair.operators.ordering import (
    assign_range_buckets,
    sum_preceding,
    with_prefix_sums,
)
from emptychair.workspace import keeps_only_result, store

_BISECTION_STEPS = 50


def _bisect(
    predicate: Callable[[float], bool], fallback: float, target: float
) -> float:
    """Return the value closest to ``target`` that satisfies a monotonic predicate, or ``fallback`` if none does."""
    if predicate(target):
        return target
    for _ in range(_BISECTION_STEPS):
        midpoint = (fallback + target) / 2
        fallback, target = (
            (midpoint, target) if predicate(midpoint) else (fallback, midpoint)
        )
    return fallback


@dataclass(frozen=True)
class SourceSizes:
    """Histogram of source sizes: the distinct token counts and the number of sources with each.

    With ``N`` tokens there are fewer than ``sqrt(2 N)`` distinct counts, regardless of the number of sources.
    """

    tokens: np.ndarray
    sources: np.ndarray

    def normaliser(self, exponent: float) -> float:
        """Return the sum of all sources' token counts, each raised to ``exponent``."""
        return float(self.sources @ self.tokens**exponent)

    def entropy(self, exponent: float) -> float:
        """Return the entropy of the weights in bits. It decreases as the exponent increases."""
        weights = self.tokens**exponent / self.normaliser(exponent)
        return float(-self.sources @ (weights * np.log2(weights)))

    def most_epochs(self, exponent: float, budget: float) -> float:
        """Return the number of epochs over the smallest source. It decreases as the exponent increases."""
        return float(
            budget * self.tokens.min() ** (exponent - 1) / self.normaliser(exponent)
        )

    def exponent_for(
        self, target_entropy: float, budget: float, max_epochs: float
    ) -> float:
        """Find the largest exponent in [0, 1] that reaches ``target_entropy``, raised as needed for ``max_epochs``."""
        if self.most_epochs(1.0, budget) > max_epochs:
            raise ValueError(
                f"A budget of {budget:.0f} tokens needs more than {max_epochs} epochs of the corpus"
            )
        target_exponent = _bisect(
            lambda exponent: self.entropy(exponent) >= target_entropy, 0.0, 1.0
        )
        return _bisect(
            lambda exponent: self.most_epochs(exponent, budget) <= max_epochs,
            1.0,
            target_exponent,
        )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_slices(batches):
        texts = Texts(batch["text"])
        in_word = is_not_space(texts.data)
        word_ends = np.flatnonzero(in_word[:-1] & ~in_word[1:])
        yield batch.drop_columns("text").append_column(
            "n_tokens", np.diff(np.searchsorted(word_ends, texts.bounds)) + 1
        )


def _add_quotas(
    totals: DataFrame,
    budget: int | None,
    evenness: float,
    entropy_bits: float | None,
    max_epochs: float,
) -> DataFrame:
    """Add ``exponent``, ``weight`` and ``quota`` columns to the per-source token totals."""
    histogram = sorted(totals.groupBy("tokens").count().collect())
    exponent, normaliser = 1.0, 1.0
    if histogram:
        sizes = SourceSizes(*np.array(histogram, float).T)
        budget = sizes.normaliser(1.0) if budget is None else budget
        target_entropy = (
            (1 - evenness) * sizes.entropy(1.0) + evenness * sizes.entropy(0.0)
            if entropy_bits is None
            else entropy_bits
        )
        exponent = sizes.exponent_for(target_entropy, budget, max_epochs)
        normaliser = sizes.normaliser(exponent)
    weight = F.pow("tokens", exponent) / normaliser
    quota = F.round(weight * (budget or 0)).cast("long")
    return totals.withColumns(
        {"exponent": lit(exponent), "weight": weight, "quota": quota}
    )


@keeps_only_result
def temperature_mix(
    docs: DataFrame,
    budget: int | None = None,
    evenness: float = 0.75,
    entropy_bits: float | None = None,
    max_epochs: float = 4.0,
    block_tokens: int = 1 << 16,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample documents with temperature-scaled ``source`` weights, returning one row per draw.

    A document's tokens are its words plus an end token, and ``budget`` defaults to the corpus token count. The target
    entropy of the weights is ``entropy_bits`` if given; otherwise ``evenness`` interpolates between the natural and
    uniform entropy. No source is read more than ``max_epochs`` times. Null is treated as a source of its own.

    Each source meets its quota to within half a document, and a document repeats only once its source is exhausted.
    Columns: ``doc_id``, ``source``, ``n_tokens``, ``epoch``, ``block``, the source's ``weight``, the ``exponent``, and
    ``progress`` from 0 to 1. Reading in ``progress`` order preserves the mixture weights throughout training.
    """
    corpus = Corpus.of(docs, "source")
    source_docs = corpus.rows.select("doc_id", col("source").cast("string"), "text")
    doc_sizes = store(
        source_docs.mapInArrow(
            _count_tokens, "doc_id long, source string, n_tokens long"
        )
    )
    totals = store(doc_sizes.groupBy("source").agg(F.sum("n_tokens").alias("tokens")))
    source_quotas = measure_and_hint(
        _add_quotas(totals, budget, evenness, entropy_bits, max_epochs)
    )

    block_id = choice(ceil(col("tokens") / block_tokens), seed, "block", "doc_id")
    doc_blocks = null_safe_join(doc_sizes, source_quotas, ["source"]).withColumn(
        "block", block_id
    )
    blocks = doc_blocks.groupBy("source", "block", "tokens", "quota").agg(
        F.sum("n_tokens").alias("held")
    )
    block_epochs = blocks.filter("quota > 0").withColumn(
        "epoch", expr("explode(sequence(0, (quota - 1) div tokens))")
    )
    sort_keys = ["epoch", "draw", "block"]
    randomised_blocks = block_epochs.withColumn(
        "draw", uniform(seed, "turn", "source", "epoch", "block")
    )
    block_offsets = with_prefix_sums(
        store(assign_range_buckets(randomised_blocks, ["source"], sort_keys)),
        ["source"],
        sort_keys,
        {"before": col("held")},
    )

    block_window = Window.partitionBy("source", "block").orderBy(
        uniform(seed, "place", "doc_id"), "doc_id"
    )
    doc_offsets = doc_blocks.withColumn(
        "within", sum_preceding("n_tokens", block_window)
    )
    sampled_blocks = block_offsets.filter("before < quota").select(
        "source", "block", "epoch", "before"
    )
    samples = null_safe_join(
        doc_offsets, sampled_blocks, ["source", "block"], "inner"
    ).filter("before + within + n_tokens / 2 <= quota")
    progress = ((col("before") + col("within")) / col("quota")).alias("progress")
    return samples.select(
        "doc_id", "source", "n_tokens", "epoch", "block", "weight", "exponent", progress
    )
