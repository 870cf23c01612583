"""Incrementally refresh derived tables from an append-only listings table.

Outlier fences and facts are computed independently per book, so a refresh only recomputes books
with new rows. Each derived table records the source version it reflects. That metadata is
committed with its rows, so the next run completes an interrupted refresh.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from bookwatch.sources.inputs import BOOK_KEY
from bookwatch.sources.scratch import checkpoint
from bookwatch.sources.tables import Table


class IncrementalRefresh:
    """Refreshes derived tables to the current version of `listings` with the given `settings`."""

    def __init__(self, listings: Table, *settings: object, rebuild: bool = False):
        self._listings = listings
        self._rebuild = rebuild
        self._basis = {
            "source": listings.name,
            "settings": [str(value) for value in settings],
        }
        self._version = listings.version().number

    def apply(
        self,
        target: Table,
        build_rows: Callable[[DataFrame | None], DataFrame],
        expand_keys: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Upsert `build_rows(book_keys)` for books that changed since `target` was last refreshed.

        `book_keys` is None (full refresh) for a `rebuild`, a new table or one built with different
        settings. `expand_keys` adds other books whose rows depend on the changed ones.
        """
        metadata = {
            "basis": self._basis,
            "columns": target.schema.names,
            "version": self._version,
        }
        if self._rebuild or not self.can_update(target):
            target.replace(build_rows(None), metadata)
        elif (book_keys := self.stale_books(target)) is not None:
            if expand_keys:
                book_keys = checkpoint(expand_keys(book_keys))
            target.upsert(build_rows(book_keys), book_keys, metadata)

    def can_update(self, target: Table) -> bool:
        """Check whether `target` was built with the same source table, settings and columns."""
        metadata = target.version().note
        return (metadata.get("basis"), metadata.get("columns")) == (
            self._basis,
            target.schema.names,
        )

    def stale_books(self, target: Table) -> DataFrame | None:
        """Return the keys of books with new rows since the last refresh, or None if there are none.

        `target` must satisfy `can_update`.
        """
        added = self._listings.added_since(
            target.version().note["version"], self._version
        )
        return None if added is None else checkpoint(added.select(*BOOK_KEY).distinct())
