"""Verify that each job with an equivalent SQL query matches its columns, types and rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from reelshift.jobs import JOBS
from reelshift.sql import equivalent_sql, sql_path
from tests.support import NO_BROADCASTS, assert_matches_sql, sample_data_dir

JOBS_WITH_SQL = [name for name, job in JOBS.items() if sql_path(job).exists()]
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def assert_scalable(df):
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


def check(spark, name, source, settings):
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    result_df = JOBS[name](session, source)
    assert_scalable(result_df)
    assert_matches_sql(result_df, source, equivalent_sql(JOBS[name]))


@pytest.fixture(scope="module")
def checked_writes():
    """Check the physical plan of every Parquet write for unscalable operators."""
    original_parquet = DataFrameWriter.parquet

    def check_and_write(writer, *args, **kwargs):
        assert_scalable(writer._df)
        original_parquet(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(DataFrameWriter, "parquet", check_and_write)
        yield


@pytest.fixture(scope="module")
def checks(request, spark, awkward_source, bare_source, checked_writes):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    cases = {
        "sample": (sample_data_dir("sf0.01"), {}),
        "awkward": (awkward_source, NO_BROADCASTS),
        "bare": (bare_source, {"spark.sql.ansi.enabled": False}),
    }
    selected = [
        (item.callspec.params["name"], item.callspec.params["case"])
        for item in request.session.items
        if item.function is test_job_equals_its_sql
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, case): pool.submit(check, spark, name, *cases[case])
        for name, case in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", ["sample", "awkward", "bare"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_equals_its_sql(checks, name, case):
    checks[name, case].result()


def test_every_sql_file_has_matching_job():
    package_dir = sql_path(JOBS["migrate_report_maintain"]).parents[2]
    assert sorted(path.stem for path in package_dir.rglob("*.sql")) == sorted(
        JOBS_WITH_SQL
    )
