"""Sparse vectors stored as two array columns: ``slots`` (ascending indices) and ``amounts`` (non-zero values).

Plain arrays can be filtered, joined and stored with built-in expressions, and converted to NumPy through Arrow.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    get,
    lit,
    map_entries,
    map_from_arrays,
    map_zip_with,
    sort_array,
    zip_with,
)

VECTOR_COLUMNS = ("slots", "amounts")


def vector_to_map(
    indices: Column | str = "slots", values: Column | str = "amounts"
) -> Column:
    """Convert a sparse vector to a map from index to value."""
    return map_from_arrays(indices, values)


def interpolate(start: Column, end: Column, weight: Column) -> Column:
    """Return the non-zero ``(key, value)`` entries of ``start + weight * (end - start)`` for vectors given as maps."""

    def lerp(_: Column, start_value: Column, end_value: Column) -> Column:
        start_value = coalesce(start_value, lit(0.0))
        end_value = coalesce(end_value, lit(0.0))
        return start_value + weight * (end_value - start_value)

    entries = map_entries(map_zip_with(start, end, lerp))
    return sort_array(F.filter(entries, lambda entry: entry["value"] != 0))


def dot(coefficients: Column) -> Column:
    """Compute the dot product of the row's vector and a dense array of coefficients."""
    terms = zip_with(
        *VECTOR_COLUMNS, lambda index, value: get(coefficients, index) * value
    )
    return aggregate(terms, lit(0.0), lambda acc, term: acc + term)


def to_ml_vector(width: int) -> Column:
    """Convert the row's vector to a sparse ``pyspark.ml`` vector, which wraps the same two arrays in a struct."""

    def to_sparse_struct(indices: pa.Array, values: pa.Array) -> pa.Array:
        is_dense = np.zeros(len(indices), np.int8)
        size = np.full(len(indices), width, np.int32)
        return pa.StructArray.from_arrays(
            [is_dense, size, indices, values], ["type", "size", "indices", "values"]
        )

    return arrow_udf(to_sparse_struct, VectorUDT())(*VECTOR_COLUMNS)
