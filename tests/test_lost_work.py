"""Check that results are unchanged when Spark loses some shuffle output and recomputes only the affected tasks."""

import pytest

from riskweave.plans import feature_table, ingest, lookups, scoring
from tests import made_up

FILES_PER_TABLE = 4


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    """Write each edge-case table as several files, so that a stage can lose only some of its task outputs."""
    source_dir = tmp_path_factory.mktemp("several_files")
    for name, rows in made_up.make_edge_case_tables().items():
        for index in range(FILES_PER_TABLE):
            made_up.write_file(
                source_dir / f"{name}.parquet" / f"{index}.parquet",
                name,
                rows[index::FILES_PER_TABLE],
            )
    return str(source_dir)


@pytest.mark.parametrize(
    "job",
    [
        scoring.score_with_lookup,
        lookups.feature_lookup,
        lookups.point_in_time_lookup,
        feature_table.status_transitions,
        ingest.preprocess_records,
    ],
)
def test_recomputed_tasks_partition_rows_deterministically(
    spark, source, as_if_large, shuffled_joins, job
):
    spark_env = spark.sparkContext._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    shuffle_server_id = spark_env.blockManager().shuffleServerId()
    result_df = job(spark, source)
    expected = result_df.collect()

    shuffle_ids = list(
        get_upstream_shuffle_ids(result_df._jdf.queryExecution().toRdd())
    )
    map_output_count = sum(map(tracker.getNumAvailableOutputs, shuffle_ids))
    for shuffle_id in shuffle_ids:
        tracker.unregisterMapOutput(shuffle_id, 0, shuffle_server_id)
    assert 0 < sum(map(tracker.getNumAvailableOutputs, shuffle_ids)) < map_output_count

    assert sorted(result_df.collect(), key=repr) == sorted(expected, key=repr)
    assert sum(map(tracker.getNumAvailableOutputs, shuffle_ids)) == map_output_count


def get_upstream_shuffle_ids(rdd):
    """Yield the IDs of all shuffles in the lineage of a JVM RDD."""
    dependencies = rdd.dependencies()
    for dependency in map(dependencies.apply, range(dependencies.size())):
        if dependency.getClass().getSimpleName() == "ShuffleDependency":
            yield dependency.shuffleId()
        yield from get_upstream_shuffle_ids(dependency.rdd())
