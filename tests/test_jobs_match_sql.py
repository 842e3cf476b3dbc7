"""Compare each job that has reference SQL against that query on sample data, edge cases and empty tables."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from riskweave.cli import JOB_MODULES, JOBS
from riskweave.columns import SPLIT, UPDATE_TIMESTAMP
from riskweave.plans import ingest_sql, scoring_sql, steps_sql
from riskweave.streaming import jobs_sql
from tests.compare import assert_same_rows, get_physical_plan, run_sql
from tests.conftest import lower_size_thresholds

# Jobs with columns SQL cannot reproduce, such as random splits and load timestamps. Other tests cover those columns.
PARTIAL_REFERENCE_SQL = {
    "append_new_loads": (ingest_sql.APPENDED_ROWS, [UPDATE_TIMESTAMP, SPLIT]),
    "ingest_csv_to_splits": (ingest_sql.CLEANED_CSV_ROWS, [UPDATE_TIMESTAMP, SPLIT]),
    "score_probability_responses": (scoring_sql.TEST_ROW_ANSWERS, ["response"]),
    "split_records": (steps_sql.CLEANED_RECORDS, [SPLIT]),
    "stamped_records": (steps_sql.CLEANED_RECORDS, [UPDATE_TIMESTAMP]),
    "stream_ingest_records": (jobs_sql.STREAMED_RECORDS, [UPDATE_TIMESTAMP, SPLIT]),
}


def find_jobs_with_reference_sql():
    """Yield the jobs that have a query of the same name in their sibling ``*_sql`` module."""
    for module in JOB_MODULES:
        if importlib.util.find_spec(f"{module.__name__}_sql"):
            queries = vars(importlib.import_module(f"{module.__name__}_sql"))
            yield from (
                (name, (queries[name.upper()], []))
                for name in module.__all__
                if name.upper() in queries
            )


REFERENCE_SQL = dict(find_jobs_with_reference_sql()) | PARTIAL_REFERENCE_SQL


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def outcomes(request, spark):
    """Yield the data directory and a future with the physical plan and rows of each selected job.

    Jobs run concurrently because small jobs spend most of their time waiting.
    """
    data_dir = request.getfixturevalue(request.param)
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job(name):
        result_df = JOBS[name](spark, data_dir)
        return get_physical_plan(result_df), result_df.toArrow()

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        if request.param == "awkward_dir":
            lower_size_thresholds(patch)
        job_names = [
            case["job"] for case in selected_cases if case["outcomes"] == request.param
        ]
        yield data_dir, {name: pool.submit(run_job, name) for name in job_names}


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_job_matches_reference_sql(outcomes, job):
    data_dir, futures = outcomes
    plan, actual = futures[job].result()
    query, ignored_columns = REFERENCE_SQL[job]
    assert_same_rows(actual.drop_columns(ignored_columns), run_sql(data_dir, query))
    assert not [
        node
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")
        if node in plan
    ]
