"""Tests for ingestion: split assignment, timestamps, quarantine, and recovery after a failure."""

import math
import re
from collections import Counter
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pytest

from riskweave.columns import UPDATE_TIMESTAMP
from riskweave.errors import ReconciliationError
from riskweave.functions.literals import create_local_df
from riskweave.operators import cleaning
from riskweave.plans import ingest, ingest_sql
from riskweave.sources.catalog import export_schema
from riskweave.sources.splits import SplitTables, fingerprint_deliveries
from riskweave.sources.workspace import Workspace
from tests import made_up
from tests.compare import (
    assert_same_rows,
    get_physical_plan,
    records,
    run_sql,
    sorted_tuples,
)
from tests.stops import stop_at


def assert_one_load(rows):
    assert sum(row["split"] == "test" for row in rows) == math.ceil(len(rows) / 5)
    assert len({row[UPDATE_TIMESTAMP] for row in rows}) == 1


@pytest.mark.parametrize("table", ["quarantined_lines", "test_set", "completed_loads"])
def test_csv_ingest_recovers_from_failure_without_duplicates(
    spark, awkward_dir, config, table
):
    with stop_at(table):
        ingest.ingest_csv_to_splits(spark, awkward_dir, config)
    ingested_df = ingest.ingest_csv_to_splits(spark, awkward_dir, config)
    assert_same_rows(
        ingested_df.drop(UPDATE_TIMESTAMP, "split"),
        run_sql(awkward_dir, ingest_sql.CLEANED_CSV_ROWS),
    )
    assert_one_load(records(ingested_df))

    quarantined = records(
        Workspace(spark, awkward_dir, config).read("quarantined_lines")
    )
    assert Counter(row["reason"] for row in quarantined) == {
        "empty_line": 1,
        "badly_quoted_line": 4,
        "short_line": 2,
        "long_line": 1,
        # Two three-line files with duplicate headers: "ward_code" in one, the empty name in the other.
        "name_collision": 6,
        "missing_columns: country": 2,
        "unreadable_header": 6,
    }


def test_incremental_ingest_assigns_consecutive_ids_and_exposes_changes_by_batch(
    spark, config, tmp_path
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    config = replace(config, csv_dir=str(landing_dir))

    def write_and_ingest(filename, ages):
        lines = [
            config.roles.columns,
            *([str(age)] * len(config.roles.columns) for age in ages),
        ]
        (landing_dir / filename).write_text("\n".join(map(made_up.csv_line, lines)))
        return records(ingest.ingest_csv_to_splits(spark, str(tmp_path), config))

    initial_rows = write_and_ingest("b.csv", range(7))
    combined_rows = write_and_ingest("a [copy] 100%.csv", range(7, 18))
    assert len(
        records(ingest.ingest_csv_to_splits(spark, str(tmp_path), config))
    ) == len(combined_rows)
    new_rows = [row for row in combined_rows if row not in initial_rows]
    assert sorted((row["age"], row["id"]) for row in combined_rows) == [
        (age, str(age)) for age in range(18)
    ]
    assert_one_load(new_rows)
    assert new_rows[0][UPDATE_TIMESTAMP] > initial_rows[0][UPDATE_TIMESTAMP]
    last_load = (
        spark.read.parquet(f"{config.output_dir}/completed_loads")
        .orderBy(UPDATE_TIMESTAMP)
        .tail(1)[0]
    )
    changes_df = spark.read.parquet(f"{config.output_dir}/test_set").filter(
        f"write_batch = '{last_load.write_batch}'"
    )
    assert sorted_tuples(changes_df.select("id")) == sorted(
        (row["id"],) for row in new_rows if row["split"] == "test"
    )

    final_rows = write_and_ingest("b.csv", [*range(7), *range(18, 90)])
    assert sorted((row["age"], row["id"]) for row in final_rows) == [
        (age, str(age)) for age in range(90)
    ]


def test_loads_are_split_and_timestamped_separately_after_failure(
    spark, awkward_dir, config
):
    with stop_at("test_set", write_number=2):
        ingest.append_new_loads(spark, awkward_dir, config)
    appended = ingest.append_new_loads(spark, awkward_dir, config).toArrow()
    assert_same_rows(
        appended.drop_columns([UPDATE_TIMESTAMP, "split"]),
        run_sql(awkward_dir, ingest_sql.APPENDED_ROWS),
    )
    assert_same_rows(ingest.append_new_loads(spark, awkward_dir, config), appended)

    rows_by_load = {
        load: [row for row in records(appended) if row["load_id"] == load]
        for load in (9, 10, 11, 100)
    }
    for rows in rows_by_load.values():
        assert_one_load(rows)
    timestamps = [rows[0][UPDATE_TIMESTAMP] for rows in rows_by_load.values()]
    assert timestamps == sorted(set(timestamps))

    workspace = Workspace(spark, awkward_dir, config)
    completed_loads = sorted_tuples(
        workspace.read("completed_loads").selectExpr(
            "delivery", "train_rows + test_rows"
        )
    )
    assert completed_loads == sorted(
        (f"load_id={load}", len(rows)) for load, rows in rows_by_load.items()
    )
    assert not list(Path(config.output_dir, "_loads").rglob("*.parquet"))
    original_df = spark.read.parquet(f"{awkward_dir}/train_set.parquet")
    assert_same_rows(
        workspace.read("train_set").filter("load_id IS NULL").to(original_df.schema),
        original_df,
    )


def test_inferred_numeric_columns_are_stored_as_doubles(spark, awkward_dir, config):
    inferred_roles = ingest.ingest_with_inferred_roles(
        spark, awkward_dir, config
    ).toArrow()
    train_df = Workspace(spark, awkward_dir, config).read("train_set")
    assert (
        train_df.columns == inferred_roles.sort_by("ordinal")["column_name"].to_pylist()
    )
    assert [name for name, dtype in train_df.dtypes if dtype == "double"] == [
        "education_level"
    ]
    assert_same_rows(
        ingest.ingest_with_inferred_roles(spark, awkward_dir, config), inferred_roles
    )


def test_id_assignment_does_not_shuffle_individual_feature_columns(
    spark, awkward_dir, config, as_if_large, monkeypatch
):
    original_write = SplitTables._write_sides
    plans = []

    def write_spy(tables, df, *args):
        plans.append(get_physical_plan(df))
        original_write(tables, df, *args)

    monkeypatch.setattr(SplitTables, "_write_sides", write_spy)
    ingest.ingest_with_inferred_roles(spark, awkward_dir, config)
    (plan,) = plans
    assert max(map(int, re.findall(r"\) Exchange\nInput \[(\d+)\]", plan))) < 10


def test_append_preserves_special_characters_null_keys_and_duplicates(
    spark, tmp_path, config, as_if_large
):
    # Synthetic values, including control characters and invalid UTF-8 bytes.
    values = [
        None,
        b"",
        b" ",
        "é😀".encode(),
        b"a\nb",
        b"\x00",
        b"\x1e",
        b"\x1f",
        b"a\x1fb\x1e",
        b"\xc3",
        b"\xa9",
    ]
    pairs = [(left, right) for left in values for right in values]
    keyed_rows = [(None, None, b""), *((key, *pair) for key, pair in enumerate(pairs))]
    keyed_rows.append(keyed_rows[-1])
    df = create_local_df(
        spark, keyed_rows, "key long, one binary, other binary"
    ).selectExpr(
        "1 AS load_id",
        "key",
        "'train' AS split",
        "string(one) AS one",
        "string(other) AS other",
    )
    df = cleaning.stamp(cleaning.mark_categoricals(df, ["one"]))
    tables = SplitTables(Workspace(spark, str(tmp_path), config))
    tables.append(
        df,
        fingerprint_deliveries(df, "load_id", "key"),
        "load_id",
        "key",
        0,
        ["one", "other", "id", UPDATE_TIMESTAMP],
    )

    stored_df = tables.read()
    expected = [(position, *pair) for position, (_, *pair) in enumerate(keyed_rows)]
    assert (
        sorted_tuples(stored_df.selectExpr("int(id)", "binary(one)", "binary(other)"))
        == expected
    )
    assert [stored_df.schema[name].metadata for name in ("one", "other")] == [
        cleaning.CATEGORICAL_METADATA,
        {},
    ]


def test_split_merge_loses_no_patients_after_failure_between_table_writes(
    spark, awkward_dir, config
):
    with stop_at("test_set"):
        ingest.merge_reloaded_splits(spark, awkward_dir, config)
    merged_df = ingest.merge_reloaded_splits(spark, awkward_dir, config)
    assert_same_rows(merged_df, run_sql(awkward_dir, ingest_sql.MERGE_RELOADED_SPLITS))


def make_two_batch_source(tmp_path):
    """Yield a source directory with every other record, then with all records. Arrival times span three months."""
    tables = made_up.make_edge_case_tables()
    intake_rows = sorted(tables["intake_records"], key=lambda row: row["record_id"])
    intake_rows = [
        row | {"received_at": made_up.START + timedelta(hours=8 * i)}
        for i, row in enumerate(intake_rows)
    ]
    for batch in (intake_rows[1::2], intake_rows):
        yield made_up.write_tables(
            tmp_path / "source", tables | {"intake_records": batch}
        )


def test_late_records_for_completed_load_are_quarantined(spark, config, tmp_path):
    for source_dir in make_two_batch_source(tmp_path):
        appended_df = ingest.append_new_loads(spark, source_dir, config)
    quarantined_df = spark.read.parquet(f"{config.output_dir}/quarantined_records")
    # The first record is the only one in its load, so it does not count as late.
    assert appended_df.count() == 116
    expected = [(3 * i - 40, "load_already_complete") for i in range(2, 230, 2)]
    assert sorted_tuples(quarantined_df.select("record_id", "reason")) == expected


def test_late_records_are_appended_without_scanning_tables_for_ids(
    spark, config, tmp_path, monkeypatch
):
    for source_dir in make_two_batch_source(tmp_path):
        ingest.ingest_with_inferred_roles(spark, source_dir, config)
    tables = SplitTables(Workspace(spark, source_dir, config))
    assert sorted(int(row.id) for row in tables.read().collect()) == list(range(230))
    monkeypatch.delattr(SplitTables, "read")
    assert tables.next_id_and_time()[0] == 230


def test_catalog_ingest_recovers_from_failure_and_reconciles_tables(
    spark, config, tmp_path
):
    config = replace(
        config, catalog_schema=export_schema(Workspace(spark, str(tmp_path), config))
    )
    for source_dir in make_two_batch_source(tmp_path):
        with stop_at(
            "test_set", write_number=1 + Path(config.output_dir, "train_set").exists()
        ):
            ingest.ingest_arrivals_to_catalog(spark, source_dir, config)
    runs_df = ingest.ingest_arrivals_to_catalog(spark, source_dir, config)
    assert sorted_tuples(
        runs_df.selectExpr("run_month", "late_records", "train_rows + test_rows")
    ) == [
        (date(2025, 3, 1), 0, 88),
        (date(2025, 4, 1), 90, 90),
        (date(2025, 5, 1), 52, 52),
    ]
    union_df = spark.newSession().sql(
        "TABLE {0}.train_set UNION ALL TABLE {0}.test_set".format(config.catalog_schema)
    )
    assert union_df.columns == [*config.roles.columns, "id", UPDATE_TIMESTAMP]
    assert sorted(int(row.id) for row in union_df.collect()) == list(range(230))

    test_table = Workspace(spark, source_dir, config).table("test_set")
    test_table.replace(test_table.read().limit(3))
    with pytest.raises(ReconciliationError):
        ingest.ingest_arrivals_to_catalog(spark, source_dir, config)
