"""Many-to-one left joins that handle skewed join keys.

In the joins, ``table`` has at most one row per key, so every row of ``rows`` appears exactly once in the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.functions.names import quoted
from riskweave.scratch import materialize
from riskweave.session import shuffle_partitions

ROWS_PER_SALT = 25_000
SALTS_PER_PARTITION = 4
SAMPLE_SHARE = 0.004
MAX_BUSY_KEYS = 10_000

MAX_BROADCAST_BYTES = 256 << 20
ROW_OVERHEAD_BYTES = 64

_BUSY_KEY = "_busy_key"
_SALTS = "_salts"
_SALT = "_salt"


def salted_join(
    rows: DataFrame, table: DataFrame, key: str, traffic: DataFrame | None = None
) -> DataFrame:
    """Left-join a lookup table of any size, salting hot keys (including null) to spread them across tasks.

    Hot keys are detected by sampling. Their rows are distributed across salts, and the matching row in ``table`` is
    replicated for each salt. If ``rows`` is expensive to compute, pass a cheaper DataFrame to sample as ``traffic``,
    typically its source scan. The sample affects only load balancing, never the result.
    """
    columns = _joined_columns(rows, table, key)
    hot_keys = _find_hot_keys(rows if traffic is None else traffic, key)
    if hot_keys is None:
        return rows.join(table, key, "left").selectExpr(*columns)

    def with_salt_count(df: DataFrame) -> DataFrame:
        return df.join(
            F.broadcast(hot_keys), F.col(key).eqNullSafe(F.col(_BUSY_KEY)), "left"
        )

    # Salting by input partition also spreads identical rows, and is deterministic across task retries.
    num_salts = F.coalesce(F.col(_SALTS), F.lit(1))
    salted_rows = with_salt_count(rows).select(
        *rows.columns, (F.spark_partition_id() % num_salts).alias(_SALT)
    )
    salted_table = with_salt_count(table).select(
        *table.columns, F.explode(F.sequence(F.lit(0), num_salts - 1)).alias(_SALT)
    )
    return salted_rows.join(salted_table, [key, _SALT], "left").selectExpr(*columns)


def adaptive_broadcast_join(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left-join a lookup table that is usually small, such as one row per file or per load.

    The table is materialized first to estimate its size. It is broadcast if small; otherwise ``salted_join`` is used.
    """
    table, size_bytes = _materialize_with_size(table)
    if size_bytes > MAX_BROADCAST_BYTES:
        return salted_join(rows, table, key)
    return rows.join(F.broadcast(table), key, "left").selectExpr(
        *_joined_columns(rows, table, key)
    )


def prefilter_by_keys(table: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Filter a large table to the keys in ``wanted`` before a join, using a broadcast semi-join to avoid a shuffle.

    If ``wanted`` has too many keys to broadcast, return the table unchanged and leave filtering to the later join.
    """
    keys, size_bytes = _materialize_with_size(wanted.select(key).distinct())
    return (
        table
        if size_bytes > MAX_BROADCAST_BYTES
        else table.join(F.broadcast(keys), key, "semi")
    )


def _materialize_with_size(table: DataFrame) -> tuple[DataFrame, int]:
    """Return the materialized table and the estimated size of its hash table in bytes."""
    materialized = materialize(table)
    size_bytes = materialized.selectExpr(
        f"sum(octet_length(to_json(struct(*))) + {ROW_OVERHEAD_BYTES})"
    ).first()[0]
    return materialized, size_bytes or 0


def _joined_columns(rows: DataFrame, table: DataFrame, key: str) -> list[str]:
    return [quoted(name) for name in (*rows.columns, *table.drop(key).columns)]


def _find_hot_keys(traffic: DataFrame, key: str) -> DataFrame | None:
    """Return up to MAX_BUSY_KEYS of the hottest keys with their salt counts, or None if there are no hot keys.

    Always returns None for a streaming DataFrame, which cannot be sampled.
    """
    if traffic.isStreaming:
        return None
    spark = traffic.sparkSession
    max_salts = F.lit(SALTS_PER_PARTITION * shuffle_partitions(spark))
    required_salts = F.ceil(F.col("count") / (SAMPLE_SHARE * ROWS_PER_SALT))
    hot_keys = (
        traffic.select(F.col(key).alias(_BUSY_KEY))
        .sample(fraction=SAMPLE_SHARE, seed=0)
        .groupBy(_BUSY_KEY)
        .count()
        .filter(required_salts > 1)
        .orderBy(F.desc("count"))
        .limit(MAX_BUSY_KEYS)
        .select(_BUSY_KEY, F.least(required_salts, max_salts).cast("int").alias(_SALTS))
    )
    arrow_table = hot_keys.toArrow()
    return (
        spark.createDataFrame(arrow_table, hot_keys.schema)
        if arrow_table.num_rows
        else None
    )
