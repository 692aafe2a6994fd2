"""Physical plans: built-in operators only, pruned scans, one pass for the profile."""

import os
from datetime import datetime

from aerolayer.operators.profiling import profile_wide
from aerolayer.plans.marts import carrier_quarter_mart
from aerolayer.plans.processing import cleaned_flights
from aerolayer.plans.staging import staged_flights
from frames import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mart_plan_has_no_python_and_a_pruned_scan(spark):
    plan = plan_of(carrier_quarter_mart(staged_flights(spark, os.path.join(data_dir(), "sf0.001"))))
    assert "Python" not in plan and "ArrowEval" not in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "nr_chave" not in scan and "km_distancia" in scan
    assert "IsNotNull(id_basica)" in scan


def test_profile_scans_the_data_once(spark):
    cleaned = cleaned_flights(spark, os.path.join(data_dir(), "sf0.001"))
    plan = plan_of(profile_wide(cleaned, datetime(2024, 1, 1)))
    assert plan.count("FileScan parquet") == 1
