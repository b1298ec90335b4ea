"""Candidate split thresholds for decision stumps, and training data binned at those thresholds.

At low cardinality, each distinct value gets its own bin. At high cardinality, each bin initially covers a narrow range
and is refined only if it might contain the best split. Either way, the best split over all values is found.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, log2

from emptychair.ml.data import Block, TrainingData
from emptychair.sparse import SparseRows

# Above this many distinct values, start with log-scale bins, using a fixed number of bins per power of two.
MOST_SINGLE_VALUES = 20_000
_BINS_PER_DOUBLING = 256

# Maximum number of sub-bins created when refining a bin.
_PARTS_PER_BIN = 256

_VALUES_SCHEMA = pa.schema({"slot": pa.int32(), "amount": pa.float64()})
_ENTRIES_SCHEMA = _VALUES_SCHEMA.append(pa.field("bin", pa.int64()))


class Cuts(NamedTuple):
    """Bins sorted by feature index (``slots``) and value. Each ranges from ``lows`` to its threshold in ``values``."""

    slots: np.ndarray
    values: np.ndarray
    lows: np.ndarray

    @classmethod
    def of(cls, bins: np.ndarray) -> Cuts:
        """Build bins from (feature index, max, min) rows. Each feature also gets a bin for its implicit zeros."""
        slots, thresholds, lower_bounds = np.unique(
            np.vstack([bins, bins * (1, 0, 0), (0, 0, 0)]) + 0.0, axis=0
        ).T
        return cls(slots.astype(int), thresholds, lower_bounds)

    @property
    def stride(self) -> int:
        """The number of bins, including the padding bin."""
        return len(self.slots) + 1

    @property
    def bin_type(self) -> np.dtype:
        """The smallest unsigned dtype that can hold a bin index."""
        return np.min_scalar_type(self.stride)

    def bins_of(self, slots: np.ndarray, amounts: np.ndarray) -> np.ndarray:
        """Return each value's bin index: the first bin of its feature with a threshold at or above the value."""
        thresholds = np.unique(self.values)
        bin_keys = self.slots * len(thresholds) + np.searchsorted(
            thresholds, self.values
        )
        return np.searchsorted(
            bin_keys,
            slots.astype(int) * len(thresholds) + np.searchsorted(thresholds, amounts),
        )

    def binned(self, block: Block) -> Block:
        """Return the block with bin indices in place of feature indices and values. Padding maps to an extra last bin."""
        slots, amounts = block.rows
        bins = np.where(amounts == 0, len(self.slots), self.bins_of(slots, amounts))
        return block._replace(rows=SparseRows(bins.astype(np.int32), amounts[:, :0]))

    def bin_matrix(self, rows: SparseRows) -> np.ndarray:
        """Return the bin indices of arbitrary vectors, with one column per vector.

        Each feature's last bin has no upper bound, and unknown features are treated as padding.
        """
        last_bins = np.flatnonzero(np.diff(self.slots, append=-1))
        bins = np.minimum(self.bins_of(*rows), last_bins.take(rows.slots, mode="clip"))
        is_padding = (rows.amounts == 0) | (rows.slots > self.slots[-1])
        return np.where(is_padding, len(self.slots), bins).T.astype(
            self.bin_type, order="C"
        )

    def weight_at_or_below(self, histogram: np.ndarray) -> np.ndarray:
        """Return each class's cumulative weight at or below each threshold.

        Each row of ``histogram`` holds one class's weight per bin, followed by its total weight.
        """
        starts = np.searchsorted(self.slots, self.slots)
        stops = np.searchsorted(self.slots, self.slots, "right")
        cum_weights = np.pad(np.cumsum(histogram[:, :-1], axis=1), ((0, 0), (1, 0)))
        zero_bin_weights = histogram[:, -1:] - (
            cum_weights[:, stops] - cum_weights[:, starts]
        )
        return np.maximum(
            cum_weights[:, 1:]
            - cum_weights[:, starts]
            + zero_bin_weights * (self.values >= 0),
            0,
        )


def _collect_as_matrix(df: DataFrame) -> np.ndarray:
    return np.column_stack([column.to_numpy() for column in df.toArrow().columns])


def _bin_ranges(entries_df: DataFrame) -> np.ndarray:
    """Return the feature index, maximum value and minimum value of each ``bin``."""
    return _collect_as_matrix(
        entries_df.groupBy("slot", "bin")
        .agg(F.max("amount"), F.min("amount"))
        .drop("bin")
    )


def _distinct_entries(block: Block) -> list[pa.RecordBatch]:
    slots, amounts = (array.ravel("F") for array in block.rows)
    entries = pa.table([slots, amounts], schema=_VALUES_SCHEMA).filter(
        (slots != 0) | (amounts != 0)
    )
    return (
        entries.group_by(_VALUES_SCHEMA.names, use_threads=False)
        .aggregate([])
        .to_batches()
    )


def _fine_cuts(data: TrainingData) -> Cuts:
    entries_df = data.blocks.emit(_distinct_entries, _VALUES_SCHEMA)
    bins = _collect_as_matrix(
        entries_df.distinct()
        .selectExpr("*", "amount AS low")
        .limit(MOST_SINGLE_VALUES + 1)
    )
    if len(bins) > MOST_SINGLE_VALUES:
        log_bin = ceil(log2(F.abs("amount")) * _BINS_PER_DOUBLING)
        bins = _bin_ranges(
            entries_df.withColumn("bin", 2 * log_bin + (col("amount") > 0).cast("int"))
        )
    return Cuts.of(bins)


def quantile_cuts(data: TrainingData, bins_per_feature: int) -> Cuts:
    """Compute split thresholds for every feature.

    Features with more than ``bins_per_feature`` distinct values are split at quantiles over all samples, and at 0.
    """
    fine_cuts = _fine_cuts(data)

    def accumulate_counts(acc: np.ndarray, block: Block) -> None:
        acc += np.bincount(
            fine_cuts.binned(block).rows.slots.ravel(), minlength=fine_cuts.stride
        )

    cum_counts = np.append(
        0, np.cumsum(data.blocks.total((fine_cuts.stride,), accumulate_counts)[:-1])
    )
    starts = np.searchsorted(fine_cuts.slots, fine_cuts.slots)
    stops = np.searchsorted(fine_cuts.slots, fine_cuts.slots, "right")
    totals = np.maximum(cum_counts[stops] - cum_counts[starts], 1)
    start_quantile, end_quantile = (
        (counts - cum_counts[starts]) * bins_per_feature // totals
        for counts in (cum_counts[:-1], cum_counts[1:])
    )
    keep_mask = (
        (stops - starts <= bins_per_feature)
        | (start_quantile < end_quantile)
        | (np.roll(fine_cuts.values, -1) == 0)
    )
    zero_bins = np.arange(data.width)[:, None] * (1, 0, 0)
    return Cuts.of(
        np.vstack(
            [
                np.column_stack([fine_cuts.slots, fine_cuts.values, fine_cuts.values])[
                    keep_mask
                ],
                zero_bins,
            ]
        )
    )


class BinnedCases:
    """Training data binned at the current ``cuts`` and cached in ``blocks``. Use as a context manager."""

    def __init__(self, data: TrainingData):
        self._unbinned = data.blocks
        self.cuts = _fine_cuts(data)
        self.blocks = self._unbinned.rewritten(self.cuts.binned)

    def __enter__(self) -> BinnedCases:
        return self

    def __exit__(self, *_: object) -> None:
        self.blocks.release()

    def split_up(self, refine_mask: np.ndarray) -> np.ndarray:
        """Subdivide the bins selected by ``refine_mask``. Return the index of the old bin containing each new bin."""
        old_cuts = self.cuts

        def assign_sub_bins(block: Block) -> list[pa.RecordBatch]:
            bins = old_cuts.bins_of(*block.rows)
            slots, amounts, bins = (
                array[refine_mask[bins]] for array in (*block.rows, bins)
            )
            relative_position = (amounts - old_cuts.lows[bins]) / (
                old_cuts.values[bins] - old_cuts.lows[bins]
            )
            sub_bins = bins * _PARTS_PER_BIN + (
                relative_position * (_PARTS_PER_BIN - 1)
            ).astype(int)
            return [pa.record_batch([slots, amounts, sub_bins], _ENTRIES_SCHEMA)]

        refined_bins = _bin_ranges(
            self._unbinned.emit(assign_sub_bins, _ENTRIES_SCHEMA)
        )
        self.blocks.release()
        self.cuts = Cuts.of(
            np.vstack([np.column_stack(old_cuts)[~refine_mask], refined_bins])
        )
        self.blocks = self._unbinned.rewritten(self.cuts.binned)
        return old_cuts.bins_of(self.cuts.slots, self.cuts.values)
