"""Fault injection for table writes."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from moodlake.sources.stored import StoredTable, WriteResult


@contextmanager
def failing_writes(table_name: str) -> Iterator[None]:
    """Make every write to the named table raise an OSError while the context is active."""
    original_write = StoredTable._write

    def write_or_fail(
        table: StoredTable, *args: object, **kwargs: object
    ) -> WriteResult:
        if table.spec.name == table_name:
            raise OSError("disk full")
        return original_write(table, *args, **kwargs)

    with patch.object(StoredTable, "_write", write_or_fail):
        yield
