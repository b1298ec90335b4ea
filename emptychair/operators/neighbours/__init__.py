"""Exact nearest-neighbour search over one-hot vectors without an all-pairs comparison.

Each mismatched category adds 2 to the squared distance between two cases. Cases closer than ``2 * (m + 1)``
therefore differ in at most ``m`` categories, and *blocking* for ``m`` mismatches puts every such pair in a shared
bucket. A case with enough neighbours within that distance is resolved exactly. The rest are retried with a larger
``m`` until all possible mismatches are covered; neither cases nor candidates are ever capped.

A search never starts with all pairs; only the last few unresolved cases may fall back to brute force within their group.
With more data, neighbours are closer, so more cases resolve early in small buckets. Identical vectors are deduplicated,
large sets that differ only in their rates use an expanding grid search, and large buckets are tiled across tasks.
"""

__all__ = []
