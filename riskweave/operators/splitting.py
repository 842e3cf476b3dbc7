"""Deterministic splits and samples based on a seed and row keys, independent of row order and partitioning."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.columns import SPLIT, TEST, TRAIN
from riskweave.operators.joins import adaptive_broadcast_join

# By Hoeffding's inequality, the cutoff among n uniform draws lies outside
# test_fraction +/- CUTOFF_MARGIN_FACTOR / sqrt(n) with probability below 1e-13.
CUTOFF_MARGIN_FACTOR = 4.5

_DRAW_KEY = "_ticket"
_SIZE = "_group_size"
_CUTOFF = "_cutoff"


def uniform_hash(keys: Sequence[str], seed: int) -> Column:
    """A number between 0 and 1 that looks random and is fixed by the seed and the keys."""
    return F.xxhash64(F.lit(seed), *keys) / 2.0**64 + 0.5


def fold_number(keys: Sequence[str], num_folds: int, seed: int) -> Column:
    """Hash each row to one of ``num_folds`` folds, numbered from 0. Rows with equal keys share a fold."""
    return F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(num_folds)).cast("int")


def stable_split(
    df: DataFrame, keys: Sequence[str], test_fraction: float, seed: int
) -> DataFrame:
    """Add ``split``, holding out approximately ``test_fraction`` of the rows.

    A row's split depends only on its key, so this needs no shuffle, supports streaming and never reassigns a row when
    new data arrives.
    """
    return df.withColumn(
        SPLIT, F.when(uniform_hash(keys, seed) < test_fraction, TEST).otherwise(TRAIN)
    )


def exact_split(
    df: DataFrame,
    keys: Sequence[str],
    test_fraction: float,
    seed: int,
    within: str | None = None,
) -> DataFrame:
    """Add ``split``, holding out exactly ``test_fraction`` of the rows, rounded up, optionally stratified by ``within``.

    The rows with the lowest draws are held out. Draws are uniform, so only those near ``test_fraction`` can be the
    cutoff: about 9 * sqrt(n) candidates are sorted to find it, and the rest are only counted (Meng,
    "Scalable Simple Random Sampling and Stratified Sampling", 2013). The full rows are never shuffled.
    ``keys`` must uniquely identify a row, and the ``within`` column must not contain nulls.
    """
    group_cols = [within] if within else []
    ratio = Fraction(test_fraction).limit_denominator(1_000_000)
    keyed = df.withColumn(
        _DRAW_KEY,
        F.struct(uniform_hash(keys, seed).alias("draw"), F.struct(*keys).alias("key")),
    )

    group_sizes = df.groupBy(*group_cols).agg(F.count("*").alias(_SIZE))
    draw = F.col(_DRAW_KEY)["draw"]
    margin = CUTOFF_MARGIN_FACTOR / F.sqrt(_SIZE)
    candidates = (
        _with_group_stat(keyed.select(*group_cols, _DRAW_KEY), group_sizes, within)
        .filter(draw <= test_fraction + margin)
        .groupBy(
            *group_cols,
            _SIZE,
            F.when(draw >= test_fraction - margin, F.col(_DRAW_KEY)).alias(_DRAW_KEY),
        )
        .count()
    )
    # Rows below the candidate range are always held out and are grouped under one null draw key, which sorts first.
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*group_cols, _SIZE).orderBy(_DRAW_KEY)
    )
    cutoffs = (
        candidates.withColumn("_taken", cumulative_count)
        .filter(F.col("_taken") * ratio.denominator >= F.col(_SIZE) * ratio.numerator)
        .groupBy(*group_cols)
        .agg(F.min_by(_DRAW_KEY, "_taken").alias(_CUTOFF))
    )
    split = (
        F.when(F.col(_DRAW_KEY) <= F.col(_CUTOFF), TEST)
        .when(F.col(_CUTOFF).isNotNull(), TRAIN)
        .otherwise(
            F.raise_error(
                f"cannot split exactly: {', '.join(keys)} must identify a row"
            )
        )
    )
    return _with_group_stat(keyed, cutoffs, within).select(
        *df.columns, split.alias(SPLIT)
    )


def _with_group_stat(
    df: DataFrame, summary: DataFrame, within: str | None
) -> DataFrame:
    """Add the single per-group or global statistic in ``summary`` to each row.

    The statistic is evaluated eagerly, so later actions on the result do not rescan the input to recompute it.
    """
    if within:
        return adaptive_broadcast_join(df, summary, within)
    global_stat = df.sparkSession.createDataFrame(
        summary.dropna().toArrow(), summary.schema
    )
    return df.withColumn(summary.columns[0], global_stat.scalar())


def sample_exact(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Return a small sample of exactly ``size`` rows without replacement, or all rows if there are fewer.

    Sampling reads only the unique column ``key``. The sampled keys are then pushed down to the scan as a filter, so
    wide rows are read only from the row groups that contain them.
    """
    # Offset the seed: reusing the split's seed would sample only held-out rows.
    sampled_keys = (
        df.select(key).orderBy(uniform_hash([key], seed + 1), key).limit(size).collect()
    )
    return df.filter(F.col(key).isin([row[0] for row in sampled_keys]))
