"""Fault injection for simulating a job crash at a specific table write."""

import contextlib

import pytest

from riskweave.sources import tables


@contextlib.contextmanager
def stop_at(table_name, write_number=1, written=False):
    """Inject a failure at the n-th directory move into a table and assert that the enclosed job raises it.

    The failure occurs just before the move, or just after if ``written``. Superseded data has been moved out by then.
    """
    original_move, matched_targets = tables.move, []

    def failing_move(spark, path, target):
        if f"/{table_name}/" in f"{target}/":
            matched_targets.append(target)
            if len(matched_targets) == write_number:
                if written:
                    original_move(spark, path, target)
                raise InterruptedError("stopped by the test")
        original_move(spark, path, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(tables, "move", failing_move)
        yield
