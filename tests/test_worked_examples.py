"""Tests against hand-calculated or brute-force expected results on synthetic data."""

import math
import re
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskweave.functions.literals import create_local_df
from riskweave.operators.associations import pairwise_associations
from riskweave.operators.imputation import fill_missing, median_fill_values
from riskweave.plans import exploration, feature_table, lookups, monitoring
from tests import made_up
from tests.brute_force import read_valid_splits
from tests.compare import get_physical_plan, sorted_tuples
from tests.made_up import ROLES, START


def day(offset):
    return START + timedelta(days=offset)


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    """Write source tables with a change feed and four scoring requests for one patient.

    The patient quits smoking, has two updates with the same timestamp, and is then deleted and reinserted.
    """
    change_feed = [
        (1, 1, "Former"),
        (2, 2, "Former"),
        (4, 3, "Never"),
        (3, 3, "Current"),
        (5, 4, None),
        (6, 6, "Never"),
    ]
    updates = [
        {
            "update_id": update_id,
            "id": "p",
            "changed_at": day(offset),
            "smoking_status": status,
        }
        | {"change_type": "upsert" if status else "delete"}
        for update_id, offset, status in change_feed
    ]
    request_values = [(0, "f", 1), (3, "f", 3), (4, "f", 4), (6, None, 5)]
    requests = [
        {
            "request_id": offset,
            "id": "p",
            "requested_at": day(offset),
            "received_at": day(7),
            "gender": gender,
            "age": age,
        }
        for offset, gender, age in request_values
    ]
    tables = {
        "feature_updates": updates * 2,
        "score_requests": [*requests, requests[0]],
        "patient_features": [{"id": "p", "smoking_status": "Current"}],
        "train_set": [
            {"gender": gender, "age": age}
            for gender, age in [("f", 1), ("m", 2), ("m", 2), ("f", None)]
        ],
    }
    return made_up.write_tables(tmp_path_factory.mktemp("worked"), tables)


def test_status_history(spark, source):
    history_df = feature_table.feature_status_history(spark, source).select(
        "valid_from", "valid_to", "smoking_status"
    )
    assert sorted_tuples(history_df) == [
        (day(1), day(3), "Former"),
        (day(3), day(4), "Never"),
        (day(6), None, "Never"),
    ]


def test_transitions_do_not_span_a_delete(spark, source):
    transitions_df = feature_table.status_transitions(spark, source).select(
        "from_value", "to_value", "transitions"
    )
    assert sorted_tuples(transitions_df) == [
        ("Current", "Former", 1),
        ("Current", "Never", 1),
        ("Former", "Current", 1),
    ]


def test_point_in_time_lookup_returns_status_as_of_request_time(spark, source):
    status_df = lookups.point_in_time_lookup(spark, source).select(
        "request_id", "smoking_status"
    )
    assert sorted_tuples(status_df) == [
        (0, "Current"),
        (3, "Never"),
        (4, None),
        (6, "Never"),
    ]


def test_drift(spark, source):
    drift = {
        row[1]: row for row in sorted_tuples(monitoring.request_drift(spark, source))
    }
    assert drift["gender"] == (date(2025, 3, 3), "gender", 4, pytest.approx(0.5))
    assert [drift[name][3] for name in ("age", "bmi", "country")] == [
        pytest.approx(0.75),
        None,
        0,
    ]


def test_median_imputation_fills_missing_numerics_and_is_idempotent(spark):
    values = [(1, None), (2, math.nan), (4, math.inf), (99, None), (None, -math.inf)]
    df = create_local_df(spark, values, "age long, bmi double")
    fill_values = median_fill_values(df, ["age", "bmi"])
    imputed_df = fill_missing(df, fill_values)
    assert sorted_tuples(imputed_df) == [
        (1, None, []),
        (2, None, []),
        (3, None, ["age"]),
        (4, None, []),
        (99, None, []),
    ]
    assert (
        fill_missing(imputed_df, fill_values)
        .filter("size(filled_columns) > 0")
        .isEmpty()
    )


def test_associations_of_equal_independent_and_constant_columns(spark):
    values = [(a, a, b, "same", float(a is None), 7) for a in ("x", None) for b in "uv"]
    df = create_local_df(
        spark, values, "a string, b string, c string, d string, m double, n long"
    )
    strengths = {
        a + b: strength
        for a, b, _, strength, _ in sorted_tuples(
            pairwise_associations(df, "abcd", "mn")
        )
    }
    assert {
        pair: strength for pair, strength in strengths.items() if strength is not None
    } == pytest.approx({"ab": 1, "ac": 0, "bc": 0, "am": 1, "bm": 1, "cm": 0})
    assert {
        row[3:]
        for row in sorted_tuples(pairwise_associations(df.limit(0), "abcd", "mn"))
    } == {(None, 0)}


def test_category_pairs_are_aggregated_on_two_long_keys(spark):
    df = create_local_df(spark, [("x", "y", "z")], "a string, b string, c string")
    plan = get_physical_plan(pairwise_associations(df, "abc", ""), "simple")
    assert re.search(r"keys=\[a#\d+L, b#\d+L\], functions=\[partial_count", plan)


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_associations_distinguish_null_empty_and_shared_categories_in_duplicate_rows(
    spark, monkeypatch, hashes_collide
):
    if hashes_collide:
        monkeypatch.setattr(F, "xxhash64", lambda *columns: F.hash(*columns) % 2)
    values = [
        (a, b, b, b is None) for a in (None, "", "b") for b in (None, "", "a")
    ] * 2
    df = create_local_df(spark, values, "a string, b string, c string, d boolean")
    strengths = {
        a + b: strength
        for a, b, _, strength, _ in sorted_tuples(pairwise_associations(df, "abcd", ""))
    }
    assert strengths == pytest.approx(
        {"ab": 0, "ac": 0, "ad": 0, "bc": 1, "bd": 1, "cd": 1}
    )


def test_feature_associations_match_brute_force(spark, awkward_dir):
    train, _ = read_valid_splits(awkward_dir)
    associations = sorted_tuples(exploration.feature_associations(spark, awkward_dir))
    assert len(associations) == 300
    for *pair, measure, strength, row_count in associations:
        xs, ys = (
            [row[name] for row in train]
            for name in sorted(pair, key=ROLES.numerics.__contains__)
        )
        if measure == "pearson":
            expected = np.corrcoef(xs, ys)[0, 1]
        elif measure == "correlation_ratio":
            group_means = {
                key: np.mean([y for x, y in zip(xs, ys, strict=True) if x == key])
                for key in set(xs)
            }
            expected = np.std([group_means[key] for key in xs]) / np.std(ys)
        else:
            pair_counts = Counter(zip(xs, ys, strict=True))
            observed = np.array([[pair_counts[x, y] for x in set(xs)] for y in set(ys)])
            expected_freq = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / len(
                train
            )
            expected = math.sqrt(
                ((observed - expected_freq) ** 2 / expected_freq).sum()
                / len(train)
                / (min(observed.shape) - 1)
            )
        assert (strength, row_count) == (pytest.approx(expected), len(train))
