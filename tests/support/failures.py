"""Fault injection helpers that simulate a node failure at a chosen point in a job."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from riskengine.sources.lakehouse import Lakehouse


@contextmanager
def stopping_in(
    owner, method: str, when=lambda *args, **kwargs: True, after: bool = False
):
    """Inject a failure into calls to `method` that satisfy `when`, and assert that the block raises it.

    If `after` is true, the original method runs before the failure is raised.
    """
    original = getattr(owner, method)

    def inject_failure(*args, **kwargs):
        if not when(*args, **kwargs):
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError("stopped for the test")

    with patch.object(owner, method, inject_failure), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield


def stopping_in_swap():
    """Fail an upsert after its changes are staged, just before it overwrites the target partitions."""

    def is_partition_swap(lake, table, df, *options):
        return any("/changes/" in file for file in df.inputFiles())

    return stopping_in(Lakehouse, "replace_partitions", is_partition_swap)
