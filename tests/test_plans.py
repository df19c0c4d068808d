"""Check each built-in job against its reference SQL, or against its invariants if it has no SQL equivalent."""

import bisect
import importlib
from concurrent.futures import Future, ThreadPoolExecutor
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import pytest

from boxsift.cli import discover_jobs
from boxsift.plans import downloads_sql, resumable_sql, subsets_sql
from tests.awkward_tables import write_edge_case_tables
from tests.support import LARGE_DATA_CONF, assert_same_rows, run_sql, table_to_tuples

JOBS = discover_jobs()
SQL_STATEMENTS = {
    name: getattr(importlib.import_module(f"{job.__module__}_sql"), name.upper(), None)
    for name, job in JOBS.items()
}


class JobRunner(NamedTuple):
    """Provides job results and runs reference SQL for one data directory."""

    data_dir: str
    started: dict[str, Future]

    def result(self, name: str) -> pa.Table:
        return self.started[name].result()

    def sql(self, statement: str) -> pa.Table:
        return run_sql(self.data_dir, statement)


@pytest.fixture(scope="module", params=["sample", "awkward"])
def runs(request, spark, data_dir, tmp_path_factory):
    """Run the jobs for all selected tests concurrently, since one job on small tables leaves most cores idle."""
    session = spark.newSession()
    if request.param == "awkward":
        data_dir = str(tmp_path_factory.mktemp("awkward"))
        write_edge_case_tables(data_dir)
        for key, value in LARGE_DATA_CONF.items():
            session.conf.set(key, value)
    selected_params = (
        test.callspec.params
        for test in request.session.items
        if "runs" in test.fixturenames
    )
    job_names = [
        params["name"] for params in selected_params if params["runs"] == request.param
    ]
    pool = ThreadPoolExecutor(6)
    yield JobRunner(
        data_dir,
        {
            name: pool.submit(lambda job=JOBS[name]: job(session, data_dir).toArrow())
            for name in job_names
        },
    )
    pool.shutdown(cancel_futures=True)


def parametrize_jobs(*names):
    return pytest.mark.parametrize("name", names)


@parametrize_jobs("approx_subset_sizes")
def test_approx_subset_sizes_are_within_tolerance(runs, name):
    exact_sizes = {
        (scope, subject): n
        for scope, subject, n in table_to_tuples(
            runs.sql(subsets_sql.EXACT_SUBSET_SIZES)
        )
    }
    estimates = table_to_tuples(runs.result(name))
    assert sorted(row[:2] for row in estimates) == sorted(exact_sizes)
    for scope, subject, estimate in estimates:
        n = exact_sizes[scope, subject]
        assert abs(estimate - n) <= (max(2, 0.05 * n) if n else 0)


@parametrize_jobs("approx_fetch_time_quantiles")
def test_approx_quantiles_are_observed_values_within_rank_tolerance(runs, name):
    times_by_host = dict(table_to_tuples(runs.sql(downloads_sql.FETCH_TIMES_PER_HOST)))
    assert sorted(runs.result(name)["host"].to_pylist()) == sorted(times_by_host)
    for host, n_calls, *estimates in table_to_tuples(runs.result(name)):
        times = times_by_host[host]
        assert n_calls == len(times) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in times
            assert bisect.bisect_left(times, estimate) <= (quantile + 0.005) * n_calls
            assert bisect.bisect_right(times, estimate) >= (quantile - 0.005) * n_calls


@parametrize_jobs("fetch_paced")
def test_rate_limited_requests_start_exactly_one_second_apart(runs, name):
    calls = runs.result(name)
    assert_same_rows(
        calls.drop_columns("start_s"), runs.sql(downloads_sql.FIRST_CALL_STATUSES)
    )
    assert sorted(calls["start_s"].to_pylist()) == list(range(len(calls)))


@parametrize_jobs("resumable_map")
def test_resumable_map_parses_sizes_across_two_runs(runs, name):
    sizes = runs.result(name)
    assert_same_rows(
        sizes.drop_columns("error_text"), runs.sql(resumable_sql.PARSED_SIZES)
    )
    assert all(
        (row["error_text"] is not None) == row["failed"] for row in sizes.to_pylist()
    )


@parametrize_jobs("list_failed_rows")
def test_unparsable_sizes_are_listed_with_errors(runs, name):
    failed_rows = runs.result(name)
    assert_same_rows(
        failed_rows.drop_columns("error_text"), runs.sql(resumable_sql.UNPARSED_SIZES)
    )
    assert all(
        "not a whole number" in text for text in failed_rows["error_text"].to_pylist()
    )
