"""Physical plans: no Python evaluation anywhere, one shuffle for N-way alignment,
filters reaching the Parquet scan."""

import os

import pytest

from marketspark import jobs
from marketspark.plans import history, premiums

from compare import rows_of_spark

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")



def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    jobs.decode_klines_job, jobs.decode_stock_sentiment_job, jobs.extract_html_rate_table_job,
    jobs.assemble_pages_job, jobs.premium_with_sentiment_job, jobs.align_outer_job,
    jobs.consolidate_panels_job, jobs.sort_by_date_job, jobs.check_calendar_job,
])
def test_no_python_in_plans(spark, data_dir, job):
    plan = plan_of(job(spark, os.path.join(data_dir, "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_alignment_shuffles_once(spark, data_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = jobs.align_outer_job(spark, os.path.join(data_dir, "sf0.001"))
        plan = plan_of(df)
        # one exchange to de-duplicate bars per ticker and date, one to align on date
        assert plan.count("Exchange hashpartitioning") == 2
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_series_filters_reach_the_scan(spark, data_dir):
    df = premiums.coin_premium_history(
        spark.read.parquet(os.path.join(data_dir, "sf0.001", "payloads.parquet")),
        spark.read.parquet(os.path.join(data_dir, "sf0.001", "bars.parquet")))
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(series), EqualTo(series,KRW-AXC)" in plan or "EqualTo(series,KRW-AXC)" in plan
    assert "EqualTo(ticker,KRW=X)" in plan or "In(ticker, [KRW=X])" in plan


def test_candle_responses_are_read_once(spark, data_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        read = lambda name: spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{name}.parquet"))
        plan = plan_of(history.coin_price_history(read("payloads"), read("asset_symbols")))
        assert plan.count("EqualTo(source,klines)") == 1
        assert plan.count("EqualTo(source,market_chart)") == 1
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin") + PYTHON_NODES
ALL_JOBS = sorted(name for name in dir(jobs) if name.endswith("_job"))


@pytest.mark.slow
@pytest.mark.parametrize("name", ALL_JOBS)
def test_no_cross_join_or_python_in_any_job(spark, data_dir, name):
    df = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))
    plan = plan_of(df)
    assert not [node for node in FORBIDDEN if node in plan]


@pytest.mark.parametrize("job", [jobs.coin_panel_job, jobs.sort_by_date_job, jobs.consolidate_panels_job,
                                 jobs.check_calendar_job, jobs.assemble_pages_job])
def test_results_do_not_depend_on_partitioning(spark, data_dir, job):
    root = os.path.join(data_dir, "odd")
    results = []
    for n in ("1", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        try:
            results.append(rows_of_spark(job(spark, root)))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]
