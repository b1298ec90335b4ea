"""Deterministic random sampling by hashing a seed and a row's key columns.

Unlike ``rand()``, a hash gives each row the same value regardless of partitioning or
task retries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

DEFAULT_SEED = 11


def _seeded_hash(seed: int, salt: str, key_cols: tuple[Column | str, ...]) -> Column:
    return xxhash64(lit(f"{salt}:{seed}"), *key_cols)


def uniform(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Sample uniformly from [0, 1). Different salts give independent samples."""
    return shiftrightunsigned(_seeded_hash(seed, salt, key_cols), 11) / float(2**53)


def choice(size: Column, seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Sample an integer uniformly from 1 to ``size``, inclusive."""
    return pmod(_seeded_hash(seed, salt, key_cols), size) + 1
