"""Solution reports against expected SQL over the same tables."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

import gridlens.plans.reports as reports
from row_checks import MEDIUM, ODD, SMALL, assert_same_rows, plan_text, spark_rows

PLANS = str(Path(reports.__file__).parent)

JOBS = {
    "category_report": reports.category_report_job,
    "category_report_by_fuel": reports.category_report_by_fuel_job,
    "period_range_report": reports.period_range_report_job,
    "generation_capacity": reports.generation_capacity_job,
    "category_totals": reports.category_totals_job,
    "detail_report": reports.detail_report_job,
    "monthly_totals": reports.monthly_totals_job,
    "monthly_generation": reports.monthly_generation_job,
    "monthly_totals_by_run": reports.monthly_totals_by_run_job,
    "monthly_category_totals": reports.monthly_category_totals_job,
    "scenario_delta_vs_base": reports.scenario_delta_vs_base_job,
    "series_preview": reports.series_preview_job,
    "solution_integrity_check": reports.solution_integrity_check_job,
    "solution_inventory": reports.solution_inventory_job,
    "monthly_capacity_factor": reports.monthly_capacity_factor_job,
    "unserved_energy_summary": reports.unserved_energy_summary_job,
}


def test_category_report_total_law(spark):
    """The grand total equals the sum of matching values whose period is known."""
    from gridlens.sources.tables import read_solution
    from pyspark.sql import functions as F
    sol = read_solution(spark, ODD)
    report_total = reports.category_report(sol, at=dt.datetime(2026, 9, 1)).agg(F.sum("TotalValue")).first()[0]
    values = reports.generation_capacity(sol).join(sol.periods.select("PeriodId"), "PeriodId", "left_semi")
    assert report_total == pytest.approx(values.agg(F.sum("Value")).first()[0], rel=1e-9)


def test_price_percentiles_rank_error(spark):
    """Each returned percentile is a real value within 1% of n in rank."""
    from pyspark.sql import functions as F
    from gridlens.sources.tables import read_solution
    from gridlens.operators.series import series_condition, select_series
    sol = read_solution(spark, MEDIUM)
    got = {r.SolutionId: r for r in reports.price_duration_percentiles(sol).collect()}
    series = select_series(sol.fullkeyinfo, series_condition(phase=None, parent_class=None, child_class=None,
                                                             properties=("Price",)))
    vals = (sol.datapoints.join(series.select("SeriesId", F.col("SolutionId").alias("sol")), "SeriesId")
            .where(F.col("Value").isNotNull()).select("sol", "Value").toPandas())
    assert set(got) == set(vals["sol"])
    for sol_id, group in vals.groupby("sol"):
        v = sorted(group["Value"])
        n = len(v)
        row = got[sol_id]
        assert row["values"] == n
        prev = None
        for q, name in zip(reports.PRICE_PERCENTILES, ("p01", "p05", "p50", "p95", "p99")):
            x = row[name]
            ranks = [i + 1 for i, y in enumerate(v) if y == x]
            assert ranks, (sol_id, name, x)
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1
            assert prev is None or prev <= x
            prev = x


def test_category_report_plan_reads_three_fact_columns(spark):
    from gridlens.sources.tables import read_solution
    plan = plan_text(reports.category_report(read_solution(spark, SMALL), at=dt.datetime(2026, 9, 1)))
    assert "ReadSchema: struct<SeriesId:bigint,PeriodId:bigint,Value:double>" in plan
    assert "EqualTo(PhaseName,ST)" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_integrity_check_fails_on_wrong_type(spark, tmp_path):
    from pyspark.sql import functions as F
    from gridlens.sources.tables import SchemaError, read_solution
    bad = str(tmp_path / "bad")
    for name in ("fullkeyinfo", "periods"):
        spark.read.parquet(f"{SMALL}/{name}.parquet").write.parquet(f"{bad}/{name}.parquet")
    (spark.read.parquet(f"{SMALL}/datapoints.parquet").withColumn("Value", F.col("Value").cast("string"))
     .write.parquet(f"{bad}/datapoints.parquet"))
    with pytest.raises(SchemaError):
        reports.solution_integrity_check_job(spark, bad)


def test_report_for_listed_runs(spark):
    from pyspark.sql import functions as F
    from gridlens.sources.tables import read_solution
    sol = read_solution(spark, SMALL)
    ids = [r[0] for r in sol.fullkeyinfo.select("SolutionId").distinct().orderBy("SolutionId").limit(3).collect()]
    full = reports.category_report(sol, at=reports.REPORT_AT).where(F.col("SolutionId").isin(*ids))
    listed = reports.category_report(sol, at=reports.REPORT_AT, solution_ids=ids)
    pruned = reports.category_report(sol, at=reports.REPORT_AT, solution_ids=ids, values_of_listed_runs_only=True)
    assert_same_rows(spark_rows(listed), spark_rows(full))
    assert_same_rows(spark_rows(pruned), spark_rows(full))
    assert "In(SolutionId" in plan_text(pruned)
