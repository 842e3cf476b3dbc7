"""Per-group model training for skewed data, where groups range from a few rows to much of the table."""

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskweave.config import BALANCED, FitSettings, Roles
from riskweave.functions.literals import create_local_df
from riskweave.models import fitting, newton
from riskweave.operators.joins import adaptive_broadcast_join
from riskweave.operators.ordered import with_position
from riskweave.scratch import materialize

MAX_TASK_ROWS = 50_000

_RESULT = """_group string, train_rows long, positives long, objective double, iterations int, converged boolean,
    weights array<struct<feature: string, category: string, weight: double>>"""


def fit_per_group(
    rows: DataFrame, by: str, roles: Roles, settings: FitSettings
) -> DataFrame:
    """Fit one model per value of the categorical column ``by``, including null. All numerics must be finite.

    Returns ``train_rows`` and ``positives`` for every group, plus ``objective``, ``iterations``, ``converged`` and the
    named ``weights`` for groups with both classes. Group sizes are computed first. Each small group is fitted within
    one task, which scales to millions of groups. Large groups stay distributed and are fitted in waves (batches) that
    share passes over the data. Their rows are written once, partitioned by wave, so each wave reads only its partition.
    """
    grouped_df = rows.select(F.col(by).cast("string").alias("_group"), *roles.columns)
    # Wrap the join key in a struct to make the join null-safe.
    grouped_df = grouped_df.withColumn("_key", F.struct("_group"))
    large_groups_df = _find_large_groups(grouped_df, roles)
    tagged_df = adaptive_broadcast_join(
        grouped_df, large_groups_df.select("_key", "_wave", "_part"), "_key"
    )
    result_dfs = [
        _fit_small_groups(tagged_df.where(F.col("_wave").isNull()), roles, settings)
    ]
    if not large_groups_df.isEmpty():
        staged_df = materialize(
            tagged_df.where(F.col("_wave").isNotNull()).select(
                *roles.columns, "_part", "_wave"
            ),
            "_wave",
        )
        for wave in fitting.iter_waves(large_groups_df.orderBy("_wave", "_part")):
            wave_df = staged_df.where(F.col("_wave") == wave[0]["_wave"])
            result_dfs.append(
                materialize(_fit_large_groups(wave_df, wave, roles, settings))
            )
    return reduce(DataFrame.union, result_dfs).withColumnRenamed("_group", by)


def _find_large_groups(grouped_df: DataFrame, roles: Roles) -> DataFrame:
    """Find the groups too large for one task, and assign each a ``_wave`` and a ``_part`` index within that wave."""
    count_aggs = (
        F.count("*").alias("train_rows"),
        F.count_if(F.col(roles.target) == 1).alias("positives"),
    )
    large_groups_df = materialize(
        grouped_df.groupBy("_group")
        .agg(*count_aggs)
        .where(F.col("train_rows") > MAX_TASK_ROWS)
    )
    position = F.col("_turn")
    wave_size = fitting.CANDIDATES_PER_WAVE
    wave_columns = {
        "_key": F.struct("_group"),
        "_wave": F.floor(position / wave_size),
        "_part": position % wave_size,
    }
    return with_position(large_groups_df, ["_group"], "_turn").withColumns(wave_columns)


def _fit_small_groups(
    grouped_df: DataFrame, roles: Roles, settings: FitSettings
) -> DataFrame:
    schema = StructType.fromDDL(_RESULT)
    class_weights = (
        None if settings.class_weights == BALANCED else settings.class_weights
    )
    fit_args = (
        len(roles.categoricals),
        fitting.search_options(settings),
        to_arrow_schema(schema),
        class_weights,
    )

    def fit_group(group: pa.Table) -> pa.Table:
        return newton.fit_small_group(group, *fit_args)

    label = F.col(roles.target).eqNullSafe(1).cast("int").alias(roles.target)
    categoricals = (F.col(name).cast("string") for name in roles.categoricals)
    return (
        grouped_df.select("_group", label, *categoricals, *roles.numerics)
        .groupBy("_group")
        .applyInArrow(fit_group, schema)
    )


def _fit_large_groups(
    rows: DataFrame, wave: list[Row], roles: Roles, settings: FitSettings
) -> DataFrame:
    candidates = {
        group["_group"]: fitting.Candidate(roles, settings, [group["_part"]])
        for group in wave
    }
    results = fitting.fit_candidates(rows, candidates, F.col("_part"))

    def get_result_fields(group: Row) -> tuple:
        result = results.get(group["_group"])
        return (
            (
                result.objective,
                result.iterations,
                result.converged,
                result.model.weights(),
            )
            if result
            else (None,) * 4
        )

    result_rows = [
        (group["_group"], group.train_rows, group.positives, *get_result_fields(group))
        for group in wave
    ]
    return create_local_df(rows.sparkSession, result_rows, _RESULT)
