"""Operators that combine or compare the train and test splits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.columns import ID, SPLIT, UPDATE_TIMESTAMP, TEST, TRAIN
from riskweave.operators.joins import prefilter_by_keys
from riskweave.operators.keys import latest_per_key
from riskweave.operators.ordered import running_totals
from riskweave.scratch import materialize


def union_splits(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union both tables, keeping duplicates, and record each row's source in ``split``."""
    return train.withColumn(SPLIT, F.lit(TRAIN)).unionByName(
        test.withColumn(SPLIT, F.lit(TEST))
    )


def get_latest_values(
    train: DataFrame, test: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Return each id with ``value_cols`` from its most recently loaded row. Ties resolve to the train split."""
    columns = (ID, UPDATE_TIMESTAMP, *value_cols)
    combined = union_splits(train.select(*columns), test.select(*columns))
    return latest_per_key(
        combined, [ID], [UPDATE_TIMESTAMP, F.col(SPLIT) == TRAIN]
    ).select(ID, *value_cols)


def deduplicate_reloads(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return one row per id with its latest values, the split it was first loaded into, and ``times_loaded``.

    Ties for both latest and first resolve to the train split. Counts from an earlier deduplication are carried over.
    """
    combined = union_splits(train, test)
    load_count = (
        F.coalesce("times_loaded", F.lit(1))
        if "times_loaded" in combined.columns
        else F.lit(1)
    )
    values = F.struct(*combined.drop(ID, SPLIT, "times_loaded").columns)
    return (
        combined.groupBy(ID)
        .agg(
            F.max_by(values, F.struct(UPDATE_TIMESTAMP, F.col(SPLIT) == TRAIN)).alias(
                "_newest"
            ),
            F.min_by(SPLIT, F.struct(UPDATE_TIMESTAMP, F.col(SPLIT) == TEST)).alias(
                SPLIT
            ),
            F.sum(load_count).alias("times_loaded"),
        )
        .select(ID, "_newest.*", SPLIT, "times_loaded")
    )


def shared_ids(train: DataFrame, test: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the ids in both splits, when each overlap began, and whether any train and test rows match on features.

    Matching rows are found by grouping on the features, which avoids a self-join. When few ids overlap, only their
    rows are shuffled for that aggregation.
    """
    in_train = F.col(SPLIT) == TRAIN
    in_test = F.col(SPLIT) == TEST
    in_both_splits = (F.col("train_rows") > 0) & (F.col("test_rows") > 0)
    combined = union_splits(train, test)
    overlapping_ids = (
        combined.groupBy(ID)
        .agg((F.bool_or(in_train) & F.bool_or(in_test)).alias("_shared"))
        .filter("_shared")
    )
    variants = (
        prefilter_by_keys(combined, overlapping_ids, ID)
        .groupBy(ID, *features)
        .agg(
            F.count_if(in_train).alias("train_rows"),
            F.count_if(in_test).alias("test_rows"),
            F.min(F.when(in_train, F.col(UPDATE_TIMESTAMP))).alias("_train_since"),
            F.min(F.when(in_test, F.col(UPDATE_TIMESTAMP))).alias("_test_since"),
        )
    )
    return (
        variants.groupBy(ID)
        .agg(
            F.sum("train_rows").alias("train_rows"),
            F.sum("test_rows").alias("test_rows"),
            F.greatest(F.min("_train_since"), F.min("_test_since")).alias(
                "overlap_since"
            ),
            F.bool_or(in_both_splits).alias("same_features"),
        )
        .filter(in_both_splits)
    )


def shapes_by_load(train: DataFrame, test: DataFrame, target: str) -> DataFrame:
    """Return the row count, positive count, cumulative row count and column count per split and load timestamp."""

    def select_load_columns(df: DataFrame) -> DataFrame:
        return df.select(
            UPDATE_TIMESTAMP, target, F.lit(len(df.columns)).alias("column_count")
        )

    load_stats = (
        union_splits(select_load_columns(train), select_load_columns(test))
        .groupBy(SPLIT, UPDATE_TIMESTAMP, "column_count")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col(target) == 1).alias("positives"),
        )
    )
    cumulative = running_totals(
        materialize(load_stats),
        [UPDATE_TIMESTAMP],
        {"total_rows": F.col("row_count")},
        within=[SPLIT],
    )
    return cumulative.select(
        SPLIT, UPDATE_TIMESTAMP, "row_count", "positives", "total_rows", "column_count"
    )


def sizes_at_cutoffs(
    train: DataFrame, test: DataFrame, cutoffs: DataFrame, target: str
) -> DataFrame:
    """Return point-in-time counts for both splits as of each distinct timestamp in the single-column ``cutoffs``.

    Each metric counts events: a row is loaded, an id first appears in train, or an id first appears in both splits.
    Events and cutoffs are unioned into one timeline, whose running totals cover all cutoffs without a range join.
    """
    (cutoff_col,) = cutoffs.columns
    metric_names = (
        "train_rows",
        "test_rows",
        "train_ids",
        "train_positives",
        "shared_ids",
    )

    def build_events(df: DataFrame, timestamp_col: str, **conditions) -> DataFrame:
        flags = (
            conditions.get(name, F.lit(False)).alias(name)
            for name in (*metric_names, "_asked")
        )
        return df.select(F.col(timestamp_col).alias(cutoff_col), *flags)

    in_train = F.col(SPLIT) == TRAIN
    combined = union_splits(
        train.select(ID, UPDATE_TIMESTAMP, target),
        test.select(ID, UPDATE_TIMESTAMP, target),
    )
    train_since, test_since = (
        F.min(F.when(in_split, F.col(UPDATE_TIMESTAMP)))
        for in_split in (in_train, ~in_train)
    )
    overlap_since = F.when(
        train_since.isNotNull() & test_since.isNotNull(),
        F.greatest(train_since, test_since),
    )
    first_seen = (
        combined.groupBy(ID)
        .agg(F.array(train_since, overlap_since).alias("_times"))
        .select(F.posexplode("_times").alias("_kind", UPDATE_TIMESTAMP))
        .filter(F.col(UPDATE_TIMESTAMP).isNotNull())
    )
    is_train_positive = in_train & (F.col(target) == 1)
    timeline = materialize(
        build_events(
            combined,
            UPDATE_TIMESTAMP,
            train_rows=in_train,
            test_rows=~in_train,
            train_positives=is_train_positive,
        )
        .union(
            build_events(
                first_seen,
                UPDATE_TIMESTAMP,
                train_ids=F.col("_kind") == 0,
                shared_ids=F.col("_kind") == 1,
            )
        )
        .union(build_events(cutoffs, cutoff_col, _asked=F.lit(True)))
        .groupBy(cutoff_col)
        .agg(
            *(F.count_if(name).alias(f"_new_{name}") for name in metric_names),
            F.bool_or("_asked").alias("_asked"),
        )
    )
    total_train_rows = timeline.agg(F.sum("_new_train_rows")).scalar()
    return (
        running_totals(
            timeline,
            [cutoff_col],
            {name: F.col(f"_new_{name}") for name in metric_names},
        )
        .filter("_asked")
        .select(
            cutoff_col,
            *metric_names,
            (total_train_rows - F.col("train_rows")).alias("newer_train_rows"),
        )
    )
