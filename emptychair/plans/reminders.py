"""Jobs that select patients for appointment reminders."""

from __future__ import annotations

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr, row_number, to_date

from emptychair.functions.metrics import metric_column, metric_columns
from emptychair.functions.temporal import hour_of_day
from emptychair.ml.data import TrainingData
from emptychair.ml.families import Family, resolve_families
from emptychair.operators import evaluation, thresholds
from emptychair.operators.consolidation import with_no_show_label
from emptychair.operators.encoding import FeatureLayout, with_vector
from emptychair.operators.features import select_scorable
from emptychair.operators.frames import broadcast_if_small, create_local_table
from emptychair.operators.history import compute_prior_rates, with_prior_rates
from emptychair.operators.ordering import number_rows
from emptychair.plans.consolidation import read_appointments, read_labelled
from emptychair.plans.evaluation import MODEL, read_scores
from emptychair.plans.features import read_matrix
from emptychair.plans.models import store_model
from emptychair.sites import OPENING_HOURS, REFERRAL, Site
from emptychair.sources.tables import write_csv
from emptychair.vocabulary import OPEN
from emptychair.workspace import materialise, output_folder, run_concurrently

SCORES_SCHEMA = (
    "row_id bigint, patient_id string, appt_date date, p1 double, remind boolean"
)


def flag_reminders(
    appointments: DataFrame, model: Model, levels: FeatureLayout, threshold: float
) -> DataFrame:
    """Score appointments that already have features and prior rates, setting ``remind`` where ``p1 >= threshold``."""
    scored_df = model.transform(with_vector(levels.encode(appointments)))
    return scored_df.select(
        "row_id",
        "patient_id",
        "appt_date",
        "p1",
        (col("p1") >= threshold).alias("remind"),
    )


def reminder_rule_by_specialty(
    spark: SparkSession, data_dir: str, min_rate: float = 0.51
) -> DataFrame:
    """Evaluate the cost-effectiveness of reminding patients whose prior no-show rate is at least ``min_rate``.

    This is the rule-based baseline that a model must beat. Patients without history default to a rate of 0.5.
    """
    appointments = read_labelled(spark, data_dir).filter(col("no_show").isNotNull())
    in_opening_hours = hour_of_day(col("appt_sec")).between(*OPENING_HOURS)
    daily_rates_df = compute_prior_rates(
        appointments,
        attended=count_if(in_opening_hours & (col("no_show") == 0)),
        missed=count_if(in_opening_hours & (col("no_show") == 1)),
    )
    outcomes = daily_rates_df.selectExpr(
        "site",
        "specialty",
        "nsp_p_g AS p1",
        "stack(2, 0, attended, 1, missed) AS (truth, appointments)",
    )
    predictions = evaluation.apply_threshold(
        outcomes.filter("appointments > 0"), min_rate
    )
    counts = evaluation.compute_confusion_counts(
        predictions, ["site", "specialty"], rows="appointments"
    )
    total_count = expr("tp + fp + fn + tn").alias("n")
    return counts.select(
        "site",
        "specialty",
        total_count,
        "tp",
        "fp",
        "fn",
        *metric_columns("cost_effectiveness"),
    )


def open_appointment_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    site: Site = REFERRAL,
    family: Family | str = "logistic",
    threshold: float = 0.5,
) -> DataFrame:
    """Train on all of a site's labelled cases, save the model, and flag open appointments that need a reminder.

    The site must have a ``status`` column. The result is empty if the training data is missing a class.
    """
    if "status" not in site.columns:
        raise ValueError(
            f"The {site.name} site records no status, so none of its appointments is known to be open"
        )
    appointments = with_no_show_label(read_appointments(spark, data_dir, site), site)
    open_df = select_scorable(appointments.filter(col("status") == OPEN), site)
    (matrix, levels), open_with_rates_df = run_concurrently(
        spark,
        lambda: read_matrix(spark, data_dir, site),
        lambda: with_prior_rates(
            materialise(open_df), appointments.filter(col("no_show").isNotNull())
        ),
    )
    with TrainingData(with_vector(matrix), levels.width) as train_data:
        model = resolve_families([family])[0].fit(train_data)
    if model is None:
        return create_local_table(spark, [], SCORES_SCHEMA)
    saved_model = store_model(
        model, levels, output_folder(spark, "open_appointment_scores", output_dir)
    )
    return flag_reminders(open_with_rates_df, saved_model, levels, threshold)


def reminder_call_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each site's daily call list, highest risk first, using its most cost-effective threshold-tuned model."""
    scores = read_scores(spark, data_dir)
    tuned_df = thresholds.tune(thresholds.sweep(scores, MODEL), MODEL)
    cost_effectiveness = F.round(metric_column("cost_effectiveness"), 12)
    rank = row_number().over(
        Window.partitionBy("site").orderBy(cost_effectiveness.desc(), "model_name")
    )
    best_models_df = (
        tuned_df.filter(cost_effectiveness.isNotNull())
        .withColumn("rank", rank)
        .filter("rank = 1")
    )

    calls = (
        scores.join(
            broadcast_if_small(best_models_df.select(*MODEL, "threshold")), list(MODEL)
        )
        .filter(col("p1") >= col("threshold"))
        .groupBy(
            "site",
            to_date("appt_at").alias("appt_date"),
            "case_id",
            "model_name",
            "threshold",
        )
        .agg(F.max("p1").alias("p1"))
    )
    ranked_df = number_rows(
        calls, [desc("p1"), "case_id"], by=["site", "appt_date"], number="call_no"
    )
    call_list = ranked_df.drop("group_size")
    write_csv(
        call_list,
        f"{output_folder(spark, 'reminder_call_list', output_dir)}/calls",
        folders=["site"],
    )
    return call_list
