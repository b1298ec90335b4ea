"""Score appointments as they arrive and monitor model performance."""

from __future__ import annotations

import hashlib
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, to_date, trunc
from pyspark.sql.streaming import StreamingQuery

from emptychair.functions.metrics import metric_columns
from emptychair.ml.models import load_model
from emptychair.operators.consolidation import consolidate
from emptychair.operators.encoding import FeatureLayout
from emptychair.operators.evaluation import (
    compute_confusion_counts,
    filter_valid_predictions,
)
from emptychair.operators.features import select_scorable
from emptychair.operators.history import HISTORY_SCHEMA, with_prior_rates
from emptychair.plans.reminders import SCORES_SCHEMA, flag_reminders
from emptychair.sites import REGIONAL, Site
from emptychair.sources.batches import (
    PARTITION_BY_BATCH_RANGE,
    PARTITION_BY_PATIENT,
    BatchTable,
    collect_partition_ids,
)
from emptychair.sources.files import has_success_marker
from emptychair.sources.tables import overwrite_writer
from emptychair.streaming.deliveries import StreamJob
from emptychair.workspace import materialise

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_MOST_STATE_STORES = 4
_PARTITIONS_PER_FILE = 4
_MONTHLY_METRICS_SCHEMA = (
    "site string, model_name string, month_start date, tp bigint, fp bigint, fn bigint, tn bigint, "
    "calls_p double, f2 double, cost_effectiveness double"
)


class ScoringStream(StreamJob):
    """Scores a site's incoming appointments with a saved model and flags those at or above ``threshold``.

    Args:
        model_dir: The directory where a training job saved ``model`` and ``levels``. Nothing is refitted.
        history_dir: The attendance history directory. Each appointment uses only history from earlier days. Each
            history version is partitioned by patient once, so a micro-batch reads only its own patients' partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model_dir: str,
        history_dir: str,
        site: Site = REGIONAL,
        threshold: float = 0.5,
    ):
        super().__init__(spark, folder)
        self.history_dir = history_dir
        self.site = site
        self.threshold = threshold
        self.inputs = (site.extracts_table,)
        self.model = load_model(spark, f"{model_dir}/model")
        self.levels = FeatureLayout.load(spark, f"{model_dir}/levels")
        self.scores = BatchTable(
            spark,
            f"{self.folder}/scores",
            SCORES_SCHEMA,
            partition=PARTITION_BY_BATCH_RANGE,
        )

    def prepare(self, extracts_df: DataFrame) -> DataFrame:
        return select_scorable(consolidate(extracts_df, self.site), self.site)

    def history_of(self, appointments_df: DataFrame) -> DataFrame:
        """Read the current history partitions for the patients in the materialised ``appointments_df``."""
        history_df = self.spark.read.schema(HISTORY_SCHEMA).parquet(self.history_dir)
        input_files = sorted(history_df.inputFiles())
        cache_path = f"{self.folder}/history_by_patient/{hashlib.sha256(repr(input_files).encode()).hexdigest()[:16]}"
        partition_expr = f"{PARTITION_BY_PATIENT} % {_PARTITIONS_PER_FILE * max(len(input_files), 1)}"
        if not has_success_marker(self.spark, cache_path):
            overwrite_writer(
                history_df.withColumn("part", expr(partition_expr)).hint(
                    "rebalance", "part"
                ),
                ["part"],
            ).parquet(cache_path)
        partitioned_df = self.spark.read.schema(
            f"{HISTORY_SCHEMA}, part bigint"
        ).parquet(cache_path)
        return partitioned_df.filter(
            col("part").isin(collect_partition_ids(appointments_df, partition_expr))
        ).drop("part")

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = materialise(batch_df)
        appointments_df = with_prior_rates(incoming_df, self.history_of(incoming_df))
        self.scores.commit(
            batch_id,
            flag_reminders(appointments_df, self.model, self.levels, self.threshold),
        )

    def result(self) -> DataFrame:
        return self.scores.read()


class PerformanceStream(StreamJob):
    """Upserts each model's monthly error metrics and cost-effectiveness. Late outcomes update their appointment month.

    The state is only four counts per site, model and month, small enough for Spark's built-in streaming aggregation.
    """

    inputs = ("archived_scores",)
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.months = BatchTable(
            spark,
            f"{self.folder}/months",
            _MONTHLY_METRICS_SCHEMA,
            ["site", "model_name", "month_start"],
        )

    def prepare(self, predictions_df: DataFrame) -> DataFrame:
        month = trunc(to_date("appt_at"), "month").alias("month_start")
        counts_df = compute_confusion_counts(
            filter_valid_predictions(predictions_df), ["site", "model_name", month]
        )
        return counts_df.select(
            "*", *metric_columns("calls_p", "f2", "cost_effectiveness")
        )

    def start(self, *streams: DataFrame, **trigger: Any) -> StreamingQuery:
        # A query creates one state store per shuffle partition on first start, so cap the count to avoid too many.
        original_partitions = self.spark.conf.get(_SHUFFLE_PARTITIONS)
        self.spark.conf.set(
            _SHUFFLE_PARTITIONS, min(int(original_partitions), _MOST_STATE_STORES)
        )
        try:
            return super().start(*streams, **trigger)
        finally:
            self.spark.conf.set(_SHUFFLE_PARTITIONS, original_partitions)

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark updates aggregation state only when the batch is evaluated, so materialise it even on a no-op replay.
        self.months.commit(batch_id, materialise(batch_df))

    def result(self) -> DataFrame:
        return self.months.read()
