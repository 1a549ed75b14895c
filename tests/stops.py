"""Fault injection helpers that fail a job immediately before or after a load is published."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import count
from unittest.mock import patch

import pytest

from starloom.tables.table import Table, Version

_INJECTED_FAILURE_MESSAGE = "stopped for the test"


def stopped_before_publishing(
    table_name: str, after: int = 0
) -> AbstractContextManager:
    """Let ``after`` loads succeed, then inject and expect a failure between write and publish."""
    return _inject_publish_failure(table_name, after, is_published=False)


def stopped_after_publishing(table_name: str) -> AbstractContextManager:
    """Inject and expect a failure after a load is published, before the job records it elsewhere."""
    return _inject_publish_failure(table_name, 0, is_published=True)


@contextmanager
def _inject_publish_failure(
    table_name: str, after: int, is_published: bool
) -> Iterator[None]:
    original_publish = Table._publish
    load_counter = count()

    def publish_with_failure(table: Table, version: Version) -> None:
        should_fail = (
            table.spec.name == table_name
            and version.folders
            and next(load_counter) >= after
        )
        if is_published or not should_fail:
            original_publish(table, version)
        if should_fail:
            raise RuntimeError(_INJECTED_FAILURE_MESSAGE)

    with patch.object(Table, "_publish", publish_with_failure), pytest.raises(
        Exception, match=_INJECTED_FAILURE_MESSAGE
    ):
        yield
