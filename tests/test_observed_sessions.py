"""Tests for models in a Spark session that has used an Observation, as jobs that record row counts do."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Observation
from pyspark.sql.functions import count

from emptychair.ml.data import TrainingData
from emptychair.ml.families import Family
from tests.samples import NUM_FEATURES, one_hot_cases


def test_newly_fitted_classifier_scores_after_observation(spark):
    cases_df = one_hot_cases(spark, 100)
    observation = Observation()
    cases_df.observe(observation, count("*").alias("rows")).collect()
    with TrainingData(cases_df, NUM_FEATURES) as data:
        model = Family.of_estimator("plain", LogisticRegression(maxIter=2), {}).fit(
            data
        )
    assert (
        len(model.transform(cases_df).filter("p1 BETWEEN 0 AND 1").collect())
        == observation.get["rows"]
    )
