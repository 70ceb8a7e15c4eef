"""Incremental consumption of rows appended to a source table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from skyledger.sources.table import Progress, Table


@dataclass(frozen=True)
class ChangeFeed:
    """Tracks appends to ``source`` for ``target``, starting from the first commit by default.

    The offset is stored under ``name`` in the target's commits, so it survives restarts and
    advances atomically with the written rows.
    """

    name: str
    source: Table
    target: Table

    def start_now(self) -> None:
        """Start at the current source version, skipping existing rows. No-op if already started."""
        if self.target.position(self.name) is None:
            self.target.mark({self.name: self.source.version})

    def is_behind(self) -> bool:
        """Return whether the source has unconsumed appends, without reading any rows."""
        return bool(self._appended(self.source.version))

    def pending(self) -> DataFrame:
        """Return the unconsumed rows without advancing the offset."""
        return self.source.read_files(self._appended(self.source.version))

    def consume(self, write: Callable[[DataFrame, Progress], None]) -> None:
        """Pass unconsumed rows to ``write``, which must commit the new offset to the target.

        If there are none, ``write`` is called only to create a target that does not exist yet.
        """
        latest_version = self.source.version
        files = self._appended(latest_version)
        if files or (latest_version and not self.target.version):
            write(self.source.read_files(files), {self.name: latest_version})

    def append(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Transform the unconsumed rows, append them to the target and advance the offset."""
        self.consume(lambda df, progress: self.target.append(transform(df), progress))

    def _appended(self, end_version: int) -> list[str]:
        return self.source.appended_files(
            self.target.position(self.name) or 0, end_version
        )
