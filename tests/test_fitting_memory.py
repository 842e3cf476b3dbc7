"""Tests that workers hold only a small batch of their partition at a time during fitting. Patient data is synthetic."""

import pytest
from pyspark.accumulators import AddingAccumulatorParam

from riskweave.config import FitSettings, Roles
from riskweave.models import fitting, grouped, newton
from riskweave.plans import experiments, training

SMALL_BATCH_BYTES = 1_000


@pytest.fixture
def batch_sizes(spark, monkeypatch):
    """Force all rows into one task and record the size in bytes of each Arrow batch its worker receives."""
    sizes = spark.sparkContext.accumulator((), AddingAccumulatorParam(()))
    original_sum_blocks = newton.sum_blocks

    def record_size(batch):
        sizes.add((batch.nbytes,))
        return batch

    monkeypatch.setattr(fitting, "MIN_ROWS_PER_TASK", fitting.ROWS_PER_TASK)
    monkeypatch.setattr(
        newton,
        "sum_blocks",
        lambda batches, **kwargs: original_sum_blocks(
            map(record_size, batches), **kwargs
        ),
    )
    return sizes


def test_streams_large_partition_to_worker_in_small_batches(spark, batch_sizes):
    df = spark.range(900_000).selectExpr(
        "string(id % 7) AS ward", "double(id % 50) AS age", "id % 3 AS ill"
    )
    original_max_bytes = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    fit = fitting.fit_logistic(
        df, Roles(("ward",), ("age",), "ill"), FitSettings(max_iter=1)
    )
    assert fit.row_count == 900_000
    assert sum(batch_sizes.value) > 11_000_000
    assert max(batch_sizes.value) < 4_000_000
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
        == original_max_bytes
    )


@pytest.mark.parametrize(
    "job",
    [
        experiments.cross_validate_penalty,
        training.train_register_lookup_model,
        training.retrain_and_promote,
        experiments.models_per_country,
    ],
)
def test_training_job_uses_bounded_batch_size(
    spark, awkward_dir, batch_sizes, monkeypatch, job
):
    monkeypatch.setattr(fitting, "BATCH_BYTES", SMALL_BATCH_BYTES)
    monkeypatch.setattr(grouped, "MAX_TASK_ROWS", 30)
    job(spark, awkward_dir)
    assert max(batch_sizes.value) < 3 * SMALL_BATCH_BYTES
