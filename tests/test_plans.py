"""Physical plan shape of the report jobs: one pruned scan, no Python."""

import pytest

from equitab.plans import credit, predictions, recidivism
from tests.conftest import data_dir


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [recidivism.recidivism_by_race, recidivism.recidivism_by_sex,
                                 credit.credit_by_sex, credit.credit_by_age])
def test_single_scan_without_python(spark, job):
    plan = executed_plan(job(spark, data_dir("sf0.001")))
    assert plan.count("FileScan parquet") == 1
    assert "Python" not in plan


def test_scan_reads_only_needed_columns(spark):
    plan = executed_plan(recidivism.recidivism_by_race(spark, data_dir("sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    for unused in ("c_charge_desc", "person_id", "decile_score", "c_jail_in"):
        assert unused not in scan


def test_dataset_filter_reaches_the_scan(spark):
    plan = executed_plan(predictions.prediction_di_by_agency(spark, data_dir("sf0.001")))
    scans = [line for line in plan.splitlines()
             if "FileScan parquet" in line and "model_predictions" in line]
    assert scans and "EqualTo(dataset,screenings)" in scans[0]
