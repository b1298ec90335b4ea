"""One-hot encoding with persisted levels, so that training and scoring use the same slots (feature indices).

An *encoded* row has two rate columns and ``ones``, the sorted slots of its active indicators. This is the most
compact form to store and shuffle; :func:`with_vector` converts it to a general sparse vector.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    every,
    expr,
    get,
    inline,
    lit,
)

from emptychair.functions.literals import constant_array, constant_map
from emptychair.functions.text import quoted
from emptychair.operators.features import RATE_COLUMNS
from emptychair.operators.frames import (
    join_group_summary,
    disambiguate_headers,
    create_local_table,
)
from emptychair.operators.ordering import number_rows
from emptychair.workspace import materialise

LEVELS_SCHEMA = "feature string, level_name string, slot int, n_cases bigint"
FIRST_LEVEL_SLOT = len(RATE_COLUMNS)

# Up to this many levels are inlined in the query plan as literals. Above that, levels are looked up with joins.
MAX_INLINE_LEVELS = 2_000


@dataclass(frozen=True)
class FeatureLayout:
    """The feature vector layout: the two rates, then one indicator per level of each categorical feature.

    Attributes:
        table: One row per level, in ``LEVELS_SCHEMA``.
        spans: The slot range of each categorical feature that has levels, in slot order.
        names: The level names in slot order, or None if there are too many to inline.
    """

    table: DataFrame
    spans: Mapping[str, range]
    names: Sequence[str] | None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        categories: Sequence[str],
        declared: Mapping[str, Sequence[str]] | None = None,
        max_inline_levels: int = MAX_INLINE_LEVELS,
    ) -> FeatureLayout:
        """Fit a level for every non-null value of ``categories``, however rare, plus the ``declared`` levels."""
        spark = df.sparkSession
        casts = ", ".join(f"string({quoted(name)})" for name in categories)
        observed = df.selectExpr(
            f"posexplode(array({casts})) AS (place, level_name)", "1 AS n_cases"
        ).dropna()
        declared_rows = [
            (categories.index(feature), name, 0)
            for feature, names in (declared or {}).items()
            for name in names
        ]
        level_keys = ["place", "level_name"]
        counts = (
            observed.union(
                create_local_table(spark, declared_rows, observed.schema).coalesce(1)
            )
            .groupBy(*level_keys)
            .agg(F.sum("n_cases").alias("n_cases"))
            .withColumn("feature", get(constant_array(categories, "string"), "place"))
        )

        first_levels = counts.orderBy(*level_keys).take(max_inline_levels + 1)
        if len(first_levels) <= max_inline_levels:
            indexed_levels = enumerate(first_levels, FIRST_LEVEL_SLOT)
            rows = [
                (level.feature, level.level_name, slot, level.n_cases)
                for slot, level in indexed_levels
            ]
            return cls._inlined(
                create_local_table(spark, rows, LEVELS_SCHEMA).coalesce(1), rows
            )
        slot = (col("seq") + (FIRST_LEVEL_SLOT - 1)).cast("int").alias("slot")
        table = number_rows(counts, level_keys).select(
            "feature", "level_name", slot, "n_cases"
        )
        return cls._joined(materialise(table))

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, max_inline_levels: int = MAX_INLINE_LEVELS
    ) -> FeatureLayout:
        """Load the levels that :meth:`save` wrote to ``path``."""
        table = spark.read.schema(LEVELS_SCHEMA).parquet(path)
        first_levels = table.orderBy("slot").take(max_inline_levels + 1)
        return (
            cls._inlined(table, first_levels)
            if len(first_levels) <= max_inline_levels
            else cls._joined(table)
        )

    @classmethod
    def _inlined(cls, table: DataFrame, rows: Sequence[Sequence]) -> FeatureLayout:
        level_counts = Counter(row[0] for row in rows)
        starts = accumulate(level_counts.values(), initial=FIRST_LEVEL_SLOT)
        spans = {
            feature: range(start, start + level_counts[feature])
            for feature, start in zip(level_counts, starts)
        }
        return cls(table, spans, [row[1] for row in rows])

    @classmethod
    def _joined(cls, table: DataFrame) -> FeatureLayout:
        slot_bounds = (
            table.groupBy("feature")
            .agg(F.min("slot").alias("first"), F.max("slot"))
            .orderBy("first")
        )
        return cls(
            table,
            {
                feature: range(low, high + 1)
                for feature, low, high in slot_bounds.collect()
            },
            None,
        )

    def save(self, path: str) -> None:
        """Write the levels to ``path`` as Parquet, overwriting any existing data."""
        self.table.write.mode("overwrite").parquet(path)

    @property
    def width(self) -> int:
        """The length of the feature vector."""
        return FIRST_LEVEL_SLOT + sum(map(len, self.spans.values()))

    def _names_of(self, feature: str) -> Sequence[str]:
        return [
            self.names[slot - FIRST_LEVEL_SLOT] for slot in self.spans.get(feature, ())
        ]

    def _table_of(self, feature: str, name_col: str, slot_col: str) -> DataFrame:
        return (
            self.table.filter(col("feature") == feature)
            .select("level_name", "slot")
            .toDF(name_col, slot_col)
        )

    def _slot_in(self, span: range, default: int) -> Column:
        """Return an encoded row's active slot within ``span``, or ``default`` if there is none."""
        positions = range(
            sum(other.start < span.start for other in self.spans.values()), -1, -1
        )
        exprs = [
            f"IF(get(ones, {n}) BETWEEN {span.start} AND {span.stop - 1}, get(ones, {n}), NULL)"
            for n in positions
        ]
        return expr(f"coalesce({', '.join(exprs)}, {default})")

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace the categorical columns with ``ones``. A null or unseen value sets no indicator."""
        slots, columns_to_drop = [], list(self.spans)
        for feature, span in self.spans.items():
            level_name = expr(f"string({quoted(feature)})")
            if self.names is not None:
                slot = constant_map(dict(zip(self._names_of(feature), span)), "int")[
                    level_name
                ]
            else:
                slot = f"_slot_{span.start}"
                df = join_group_summary(
                    df.withColumn(feature, level_name),
                    self._table_of(feature, feature, slot),
                    [feature],
                )
                columns_to_drop.append(slot)
            slots.append(coalesce(slot, lit(-1)))
        return df.withColumn("ones", array_remove(array(*slots, lit(-1)), -1)).drop(
            *columns_to_drop
        )

    def take_out(
        self, encoded: DataFrame, feature: str, transform: Callable[[Column], Column]
    ) -> DataFrame:
        """Decode ``feature`` into a column and clear its indicators. Rows with none set default to the first level.

        The column holds ``transform`` applied to the level name, evaluated once per level rather than once per row.
        """
        span = self.spans.get(feature, range(0))
        with_slot = encoded.withColumn("_slot", self._slot_in(span, span.start))
        cleared = with_slot.withColumn("ones", expr("array_remove(ones, _slot)"))
        lookup = self._table_of(feature, "name", "_slot").select(
            "_slot", transform(col("name")).alias(feature)
        )
        if self.names is None:
            return join_group_summary(cleared, lookup, ["_slot"]).drop("_slot")
        lookup_array = constant_array(
            [value for _, value in sorted(lookup.collect())], "string"
        )
        return cleared.withColumn(
            feature, get(lookup_array, col("_slot") - span.start)
        ).drop("_slot")

    def column_names(self) -> list[str]:
        """Return a unique column name per slot: the rates, then ``<category>_<level>``."""
        levels = sorted(self.table.select("slot", "feature", "level_name").collect())
        return disambiguate_headers(
            [*RATE_COLUMNS, *[f"{feature}_{name}" for _, feature, name in levels]]
        )

    def widen(self, encoded: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Select the ``keep`` columns, both rates and one 0/1 column per level, for tools that need a wide table."""
        names = self.column_names()
        spans = self.spans.values()
        with_slots = encoded.withColumns(
            {f"_slot_{span.start}": self._slot_in(span, -1) for span in spans}
        )
        indicators = [
            f"int(_slot_{span.start} = {slot}) AS {quoted(names[slot])}"
            for span in spans
            for slot in span
        ]
        return with_slots.selectExpr(*keep, *RATE_COLUMNS, *indicators)


def with_vector(encoded: DataFrame) -> DataFrame:
    """Replace the rate columns and ``ones`` with the sparse vector columns ``slots`` and ``amounts``."""
    rate_slots = ", ".join(
        f"IF({rate} != 0, {slot}, -1)" for slot, rate in enumerate(RATE_COLUMNS)
    )
    rate_amounts = ", ".join(f"coalesce({rate}, 0D)" for rate in RATE_COLUMNS)
    vector_columns = {
        "slots": expr(f"array_remove(array({rate_slots}), -1) || ones"),
        "amounts": expr(
            f"array_remove(array({rate_amounts}), 0D) || array_repeat(1D, size(ones))"
        ),
    }
    return encoded.withColumns(vector_columns).drop(*RATE_COLUMNS, "ones")


def infer_one_hot_ranges(vectors: DataFrame) -> list[range]:
    """Infer the one-hot features in vectors of unknown layout, as ranges of mutually exclusive 0/1 slots."""
    exploded = inline(arrays_zip("slots", "amounts", array_prepend("slots", -1)))
    entries = vectors.select(exploded.alias("slot", "amount", "before"))
    slot_stats = (
        entries.dropna().groupBy("slot").agg(every(col("amount") == 1), F.max("before"))
    )
    ranges, can_extend = [], False
    for slot, is_indicator, max_previous_slot in sorted(slot_stats.collect()):
        if is_indicator:
            start = (
                ranges.pop().start
                if can_extend and max_previous_slot < ranges[-1].start
                else slot
            )
            ranges.append(range(start, slot + 1))
        can_extend = is_indicator
    return ranges
