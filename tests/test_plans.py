"""Physical plan checks: no Python in the hot path, broadcast station joins, pruned scans."""


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_trip_plan_is_jvm_only_with_broadcast_station_joins(spark, sf001):
    from triplens.plans import jobs
    p = _plan(jobs.build_actual_trips(spark, sf001))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
    assert "BroadcastHashJoin" in p


def test_report_scan_prunes_columns(spark, sf001):
    from triplens.plans import jobs
    df = jobs.punctuality_overall(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in plan and "InformationOwner" not in plan
    assert "EstimatedTimeAtLocation" not in plan


def test_batch_filter_is_pushed_to_the_scan(spark, sf001):
    from pyspark.sql import functions as F
    from triplens.sources import tables
    df = tables.announcements(spark, sf001).where(F.col("batch_date") >= "2026-03-28")
    assert "PushedFilters: [IsNotNull(batch_date), GreaterThanOrEqual(batch_date" in _plan(df)
