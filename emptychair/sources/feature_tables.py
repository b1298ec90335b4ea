"""Convert between wide numeric CSV tables (one column per feature) and sparse vectors."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from emptychair.functions.text import quoted
from emptychair.operators.frames import disambiguate_headers
from emptychair.sources.tables import CSV_OPTIONS, write_csv

_READ_OPTIONS = {
    **CSV_OPTIONS,
    "multiLine": "true",
    "mode": "FAILFAST",
    "maxColumns": str(1 << 20),
}
_POSITION_SUFFIX = re.compile(r"#\d+\Z")


@dataclass(frozen=True)
class FeatureTable:
    """The layout of a CSV table in which every column except ``label`` and ``keys`` is a feature.

    Columns are resolved by position, so headers that differ only in case, whitespace or Unicode form stay distinct. In
    a DataFrame, the keys are :attr:`key_columns`, the label is ``no_show``, and feature ``i`` is vector slot ``i``.

    Attributes:
        keys: The name and type of each key column, in order of sort priority.
        gzip: Whether to compress output files.
    """

    header: Sequence[str]
    label: str
    keys: Mapping[str, str]
    gzip: bool = False

    def __post_init__(self) -> None:
        if invalid_columns := [
            name for name in (self.label, *self.keys) if self.header.count(name) != 1
        ]:
            raise ValueError(
                f"The feature table needs exactly one column for each of: {', '.join(invalid_columns)}"
            )

    @classmethod
    def at(
        cls, spark: SparkSession, path: str, label: str, keys: Mapping[str, str]
    ) -> FeatureTable:
        """Infer the layout from the CSV header at ``path``. Output is gzipped if any input file is."""
        raw_df = spark.read.options(**_READ_OPTIONS | {"header": "false"}).csv(path)
        gzip = any(name.endswith(".gz") for name in raw_df.inputFiles())
        return cls([name or "" for name in raw_df.first() or ()], label, keys, gzip)

    @property
    def key_columns(self) -> list[str]:
        """The DataFrame column names of the keys."""
        return [f"key_{index}" for index in range(len(self.keys))]

    @property
    def features(self) -> list[str]:
        """The feature names, in slot order."""
        return [
            name for name in self.header if name != self.label and name not in self.keys
        ]

    @property
    def plain_features(self) -> list[str]:
        """The feature names without the suffixes added by :func:`disambiguate_headers`."""
        features = self.features
        base_names = [_POSITION_SUFFIX.sub("", name) for name in features]
        disambiguated = disambiguate_headers(base_names)
        return [
            base_names[slot] if disambiguated[slot] == name else name
            for slot, name in enumerate(features)
        ]

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read ``path`` as sparse vectors. Empty features are 0; non-numeric features and non-binary labels are errors."""
        non_feature_fields = {
            self.label: ("no_show", "double"),
            **dict(zip(self.keys, zip(self.key_columns, self.keys.values()))),
        }
        fields = [
            non_feature_fields.get(name, (f"feature_{index}", "double"))
            for index, name in enumerate(self.header)
        ]
        raw_df = (
            spark.read.schema(", ".join(map(" ".join, fields)))
            .options(**_READ_OPTIONS)
            .csv(path)
        )
        label_expr = "IF(no_show IN (0, 1), int(no_show), raise_error('A label is neither 0 nor 1')) AS no_show"
        features_sql = ", ".join(
            name for name, _ in fields if name.startswith("feature_")
        )
        dense_df = raw_df.selectExpr(
            *self.key_columns, label_expr, f"array({features_sql}) AS dense"
        )
        sparse_df = dense_df.withColumn(
            "slots",
            expr("filter(sequence(0, size(dense) - 1), slot -> dense[slot] != 0)"),
        )
        return sparse_df.withColumn(
            "amounts", expr("transform(slots, slot -> dense[slot])")
        ).drop("dense")

    def write(
        self,
        df: DataFrame,
        path: str,
        exclude_slots: Sequence[int] = (),
        partition_columns: Sequence[str] = (),
    ) -> FeatureTable:
        """Write the keys, the label and all features not in ``exclude_slots``, and return the output layout."""
        excluded = set(exclude_slots)
        selected_features = {
            slot: name
            for slot, name in enumerate(self.features)
            if slot not in excluded
        }
        header = disambiguate_headers(
            [*selected_features.values(), *self.keys, self.label]
        )
        header = header[len(selected_features) :] + header[: len(selected_features)]
        # Nearly all values are binary indicators, so omitting the decimal point halves their size.
        formatted_df = df.withColumn(
            "texts",
            expr("transform(amounts, amount -> IF(amount = 1, '1', string(amount)))"),
        )
        feature_exprs = [
            f"coalesce(get(texts, int(array_position(slots, {slot})) - 1), '0')"
            for slot in selected_features
        ]
        columns = map(
            "{} AS {}".format,
            [*self.key_columns, "no_show", *feature_exprs],
            map(quoted, header),
        )
        write_csv(
            formatted_df.selectExpr(*partition_columns, *columns),
            path,
            partition_columns,
            self.gzip,
        )
        return FeatureTable(
            header,
            header[len(self.keys)],
            dict(zip(header, self.keys.values())),
            self.gzip,
        )
