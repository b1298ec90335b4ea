"""Tests for the join that adds historical rates to training cases."""

from emptychair.operators import features
from emptychair.plans.consolidation import read_appointments
from emptychair.sites import REGIONAL


def test_historical_rates_are_not_broadcast(spark, data_dir):
    cases_df = features.leak_free_cases(
        features.materialise_with_cohort_flag(
            read_appointments(spark, data_dir, REGIONAL), REGIONAL
        ),
        REGIONAL,
    )
    assert cases_df.collect()
    assert (
        "BroadcastExchange"
        not in cases_df._jdf.queryExecution().executedPlan().toString()
    )
