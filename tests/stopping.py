"""Fault injection for simulating a job failure between writing files and committing them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from bookwatch.sources.tables import Table

_INJECTED_FAILURE_MESSAGE = "stopped on purpose"


@contextmanager
def stopping_before(table_name: str) -> Iterator[None]:
    """Inject and expect a failure after `table_name`'s files are written but before the commit."""
    original_commit = Table._commit

    def commit_or_fail(table: Table, *args: object) -> None:
        if table.name == table_name:
            raise RuntimeError(_INJECTED_FAILURE_MESSAGE)
        original_commit(table, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=_INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(Table, "_commit", commit_or_fail)
        yield
