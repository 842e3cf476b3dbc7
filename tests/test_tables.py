"""Tests for output tables, scratch storage, workspaces and the catalog."""

from contextlib import ExitStack
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest

from riskweave.errors import ConfigError, KeyViolationError, NotFoundError, SchemaError
from riskweave.folders import exists, literal
from riskweave.functions.literals import create_local_df
from riskweave.plans import exports, feature_table, lookups
from riskweave.scratch import (
    cleans_up,
    materialize,
    scratch_scope,
    get_scratch_root,
    stores_result,
)
from riskweave.session import session_setting
from riskweave.sources.catalog import export_schema, insert_keyed_rows, register_table
from riskweave.sources.tables import Table
from riskweave.sources.workspace import Workspace
from tests.compare import assert_same_rows, sorted_tuples
from tests.made_up import write_file
from tests.stops import stop_at


@pytest.fixture
def habits(spark):
    return lambda *rows: create_local_df(spark, rows, "id long, habit string")


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "my tables [new]" / "habits"))


def test_append_accumulates_rows_and_is_idempotent_per_batch(spark, table, habits):
    table.append(habits((1, "a")), "first")
    table.append(habits((2, "b")).select("habit", "id"), "second")
    table.append(habits((3, "c")), "first")
    assert sorted_tuples(table.read()) == [(1, "a"), (2, "b")]
    assert sorted_tuples(table.read_batches(["second"])) == [(2, "b")]
    assert sorted_tuples(spark.read.parquet(literal(table.path))) == [
        (1, "a", "first"),
        (2, "b", "second"),
    ]


def test_replace_can_read_from_same_table_and_retains_old_batches(table, habits):
    table.append(habits((1, "a"), (2, "b")), "first")
    table.replace(table.read().filter("id = 2"), "second")
    table.append(habits((3, "c")))
    assert sorted_tuples(table.read()) == [(2, "b"), (3, "c")]
    assert sorted_tuples(table.read_batches(["first"])) == [(1, "a"), (2, "b")]


def test_replace_recovers_from_failure_between_renames(spark, table, habits):
    table.replace(habits((1, "old")))
    with stop_at("habits"):
        table.replace(habits((1, "new")))
    assert (
        sorted_tuples(Table(spark, table.path).read())
        == sorted_tuples(spark.read.parquet(literal(table.path)))
        == [(1, "new")]
    )
    with pytest.raises(SchemaError, match="in one piece"):
        table.append(habits((2, "b")))


def test_uncommitted_write_is_ignored_and_not_deleted(table, habits):
    staged_file = Path(table.annex) / "staged-0" / "write_batch=load" / "part-0.parquet"
    write_file(staged_file, "patient_features", [{"id": "half written"}])
    with pytest.raises(NotFoundError):
        table.read()
    table.append(habits((1, "a")), "load")
    assert sorted_tuples(table.read()) == [(1, "a")]
    assert staged_file.exists()


def test_append_rejects_schema_mismatch(table, habits):
    table.append(habits((1, "a")))
    with pytest.raises(SchemaError, match="id string"):
        table.append(habits((2, "b")).selectExpr("string(id) AS id", "habit"))


def test_replace_partitions_overwrites_only_affected_partitions(spark, table, habits):
    table.replace_partitions(habits((1, "a"), (1, "b"), (2, "c")), by="id")
    with stop_at("habits"):
        table.replace_partitions(habits((1, "new"), (3, "d")), by="id")
    assert sorted_tuples(Table(spark, table.path).read().select("id", "habit")) == [
        (1, "new"),
        (2, "c"),
        (3, "d"),
    ]


def test_scratch_tables_use_configured_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_files = materialize(outer_df).inputFiles()
    assert not [path for path in scoped_files if exists(spark, path)]
    assert outer_df.count() == 3


def test_job_decorators_remove_scratch_files_and_keep_result(spark):
    scratch_files = []

    def job(spark):
        df = materialize(spark.range(3))
        scratch_files.extend(df.inputFiles())
        return df

    assert stores_result(job)(spark).count() == 3
    cleans_up(job)(spark)
    assert not [path for path in scratch_files if exists(spark, path)]


def test_register_table_reflects_appends_and_requires_replace_to_change_location(
    spark, awkward_dir, config, habits
):
    workspace = Workspace(spark, awkward_dir, config)
    schema = export_schema(workspace)
    original_table = workspace.table("habits")
    for row in [(1, "a"), (2, "b")]:
        original_table.append(habits(row))
        table_name = register_table(original_table, schema)
    assert sorted_tuples(spark.newSession().table(table_name)) == [(1, "a"), (2, "b")]

    other_table = Table(spark, f"{config.output_dir}/else where/habits")
    other_table.replace(habits((3, "c")).selectExpr("*", "1 AS more"))
    with pytest.raises(ConfigError, match="is not the table at"):
        register_table(other_table, schema)
    assert sorted_tuples(
        spark.table(register_table(other_table, schema, replace=True))
    ) == [(3, "c", 1)]
    assert original_table.read().count() == 2


def test_overlapping_session_setting_contexts_restore_original_value(spark):
    first, second = (session_setting(spark, "riskweave.test", "on") for _ in range(2))
    with ExitStack() as stack:
        with first:
            stack.enter_context(second)
        assert spark.conf.get("riskweave.test") == "on"
    assert spark.conf.get("riskweave.test", None) is None


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigError, match=r"spark\.checkpoint\.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))


def test_workspace_prefers_output_tables_and_never_writes_to_source(
    spark, awkward_dir, config, habits
):
    Workspace(spark, awkward_dir, config).publish("train_set", habits((1, "a")))
    assert sorted_tuples(Workspace(spark, awkward_dir, config).read("train_set")) == [
        (1, "a")
    ]
    with pytest.raises(NotFoundError, match="no table absent"):
        Workspace(spark, awkward_dir, config).read("absent")
    with pytest.raises(ConfigError):
        Workspace(spark, config.output_dir, config)


def test_exports_are_idempotent_and_readable_as_source(spark, awkward_dir, config):
    schema = export_schema(Workspace(spark, awkward_dir, config))
    config = replace(config, catalog_schema=schema)
    for job in (exports.export_sets, exports.export_features):
        assert_same_rows(
            job(spark, awkward_dir, config).toArrow(), job(spark, awkward_dir, config)
        )
    catalog_df = feature_table.publish_feature_table(spark, f"catalog:{schema}")
    assert_same_rows(
        catalog_df, feature_table.publish_feature_table(spark, awkward_dir)
    )
    with pytest.raises(KeyViolationError):
        insert_keyed_rows(catalog_df, f"{schema}.patient_features", "id")


def test_published_score_function_is_available_in_other_sessions(
    spark, awkward_dir, config
):
    schema = export_schema(Workspace(spark, awkward_dir, config))
    for _ in range(2):
        lookups.lifestyle_score_function(
            spark, awkward_dir, replace(config, catalog_schema=schema)
        )
    assert (
        spark.newSession().sql(f"SELECT {schema}.lifestyle_score('High')").first()[0]
        == 10
    )
