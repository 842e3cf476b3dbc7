"""Feature lookups for streaming micro-batches."""

import hashlib
from functools import cached_property

from pyspark.sql import DataFrame

from riskweave.folders import fingerprint
from riskweave.models.feature_spec import FeatureLookup
from riskweave.operators.features import prepare_feature_table, look_up
from riskweave.operators.joins import prefilter_by_keys
from riskweave.sources.keyed_tables import BucketedTable
from riskweave.sources.workspace import Workspace, read_location


class BatchLookup:
    """Looks up features in a deduplicated copy of the feature table that is bucketed by key.

    The copy is created on first use and reused by all streams and later runs until the source table changes.
    """

    def __init__(self, workspace: Workspace, lookup: FeatureLookup) -> None:
        self._workspace, self._lookup = workspace, lookup

    def apply(self, batch_df: DataFrame) -> DataFrame:
        """Add the feature columns and ``lookup_status``, reading only the buckets for the micro-batch's keys."""
        key = self._lookup.key
        return look_up(
            batch_df,
            prefilter_by_keys(self._copy.rows_near(batch_df), batch_df, key),
            key,
        )

    @cached_property
    def _copy(self) -> BucketedTable:
        key = self._lookup.key
        features = self._lookup.features
        source_df = read_location(self._workspace.spark, self._lookup.table)
        cache_key = hashlib.sha256(
            ",".join([fingerprint(source_df), key, *features]).encode()
        ).hexdigest()[:16]
        replica = BucketedTable(
            self._workspace.table(f"resolved_features_{cache_key}"), key
        )
        if not replica.table.exists():
            replica.create(
                prepare_feature_table(source_df, key, features),
                expected_rows=source_df.count(),
            )
        return replica
