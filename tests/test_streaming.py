"""Tests that streaming jobs produce the same tables after a restart or with incremental input."""

import math
import re
from pathlib import Path

import pytest

from riskweave.columns import SPLIT, UPDATE_TIMESTAMP
from riskweave.errors import ConfigError
from riskweave.plans.lineage import training_data_as_of
from riskweave.sources.catalog import append_to_table, export_schema
from riskweave.sources.workspace import Workspace
from riskweave.streaming import jobs, jobs_sql
from tests import made_up
from tests.compare import assert_same_rows, records, run_sql
from tests.stops import stop_at


@pytest.mark.parametrize(
    ("job", "statement", "table", "written"),
    [
        (jobs.stream_score_requests, jobs_sql.STREAM_SCORE_REQUESTS, "answers", False),
        (
            jobs.stream_request_monitor,
            jobs_sql.STREAM_REQUEST_MONITOR,
            "daily_requests",
            True,
        ),
        (
            jobs.stream_holdout_metrics,
            jobs_sql.STREAM_HOLDOUT_METRICS,
            "holdout_metrics_v10",
            True,
        ),
        (
            jobs.stream_feature_sync,
            jobs_sql.STREAM_FEATURE_SYNC,
            "synced_features",
            True,
        ),
    ],
    ids=["scoring", "monitor", "holdout", "sync"],
)
def test_batch_replay_is_idempotent(
    spark, awkward_dir, config, job, statement, table, written
):
    with stop_at(table, write_number=2, written=written):
        job(spark, awkward_dir, config)
    assert_same_rows(job(spark, awkward_dir, config), run_sql(awkward_dir, statement))
    assert len(list(Path(config.output_dir).glob("checkpoints/*/commits/[0-9]*"))) >= 3


def test_ingest_recovers_from_failure_between_train_and_test_writes(
    spark, awkward_dir, config
):
    with stop_at("test_set", write_number=2):
        jobs.stream_ingest_records(spark, awkward_dir, config)
    result = jobs.stream_ingest_records(spark, awkward_dir, config)
    assert_same_rows(
        result.drop(UPDATE_TIMESTAMP, SPLIT),
        run_sql(awkward_dir, jobs_sql.STREAMED_RECORDS),
    )
    rows = records(result)
    assert abs(
        sum(row[SPLIT] == "test" for row in rows) - len(rows) / 5
    ) <= 2 * math.sqrt(len(rows))
    assert len({row[UPDATE_TIMESTAMP] for row in rows} - {None}) == 3


def test_feature_sync_ignores_stale_updates_and_rewrites_only_affected_bucket(
    spark, config, tmp_path
):
    tables = made_up.make_edge_case_tables()
    source = made_up.write_tables(
        tmp_path / "source", {"patient_features": tables["patient_features"]}
    )
    newest_first = sorted(
        tables["feature_updates"], key=lambda row: row["changed_at"], reverse=True
    )
    for index, batch in enumerate(
        [newest_first[:150], newest_first[100:], newest_first[:1]]
    ):
        files_before = set(Path(config.output_dir).glob("synced_features/*/*.parquet"))
        path = tmp_path / "source" / "feature_updates.parquet" / f"{index}.parquet"
        made_up.write_file(path, "feature_updates", batch)
        assert_same_rows(
            jobs.stream_feature_sync(spark, source, config),
            run_sql(source, jobs_sql.STREAM_FEATURE_SYNC),
        )
    assert sorted(path.exists() for path in files_before) == [False, True, True, True]


def test_holdout_stream_reads_appended_batches_and_rejects_replaced_table(
    spark, awkward_dir, config
):
    workspace = Workspace(spark, awkward_dir, config)
    test_df = workspace.read("test_set")
    for batch_id, initial_df in {"full": test_df, "emptied": test_df.limit(0)}.items():
        workspace.table("test_set").replace(initial_df, batch_id)
    for batch_df in (test_df.filter("id < '2'"), test_df.filter("id >= '2'")):
        workspace.table("test_set").append(batch_df)
        metrics_df = jobs.stream_holdout_metrics(spark, awkward_dir, config)
    assert_same_rows(metrics_df, run_sql(awkward_dir, jobs_sql.STREAM_HOLDOUT_METRICS))

    workspace.table("test_set").replace(test_df)
    with pytest.raises(ConfigError, match="has been replaced"):
        jobs.stream_holdout_metrics(spark, awkward_dir, config)


def test_streams_models_and_runs_can_be_read_from_catalog(spark, awkward_dir, config):
    workspace = Workspace(spark, awkward_dir, config)
    schema = export_schema(workspace)
    for name in ("train_set", "test_set", "model_weights", "model_runs"):
        append_to_table(workspace.read(name), f"{schema}.{name}")
    source = f"catalog:{schema}"
    assert_same_rows(
        jobs.stream_holdout_metrics(spark, source),
        run_sql(awkward_dir, jobs_sql.STREAM_HOLDOUT_METRICS),
    )
    assert_same_rows(
        training_data_as_of(spark, source), training_data_as_of(spark, awkward_dir)
    )


def test_growing_file_is_scored_exactly_once_despite_clock_skew(
    spark, config, tmp_path
):
    tables = made_up.make_edge_case_tables()
    output_dir = Path(config.output_dir)
    source = made_up.write_tables(
        tmp_path / "source", tables | {"score_requests": tables["score_requests"][:100]}
    )
    with stop_at("answers"):
        jobs.stream_score_requests(spark, source, config)
    # Simulate clock skew by moving the first batch's checkpointed timestamp one day ahead before it is replayed.
    offset_file = output_dir / "checkpoints" / "score_requests" / "offsets" / "0"
    skewed_log = re.sub(
        r'(?<="batchTimestampMs":)[0-9]+',
        lambda m: str(int(m[0]) + 86_400_000),
        offset_file.read_text(),
    )
    offset_file.write_text(skewed_log)
    offset_file.with_name(".0.crc").unlink()
    assert jobs.stream_score_requests(spark, source, config).count() == 100

    made_up.write_tables(
        tmp_path / "source", {"score_requests": tables["score_requests"]}
    )
    assert_same_rows(
        jobs.stream_score_requests(spark, source, config),
        run_sql(source, jobs_sql.STREAM_SCORE_REQUESTS),
    )
    files_before = set(output_dir.rglob("*.parquet"))
    jobs.stream_score_requests(spark, source, config)
    assert set(output_dir.rglob("*.parquet")) == files_before
    assert len(list(output_dir.glob("resolved_features_*"))) == 1
