"""A persistent log of completed steps, so that a job can be safely rerun after an interruption at any point."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from textwrap import wrap
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from farelake.sources import storage

_DIGITS, _DIGITS_PER_FOLDER = 10, 2


@dataclass(frozen=True)
class CommitLog:
    """A commit log stored in ``folder`` as one empty marker file per entry.

    A marker either exists or does not, so entries are atomic and concurrent steps
    need no locking. Record a step only after its output is committed.
    """

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        storage.validate_literal_path(self.folder)

    def entries(self) -> set[tuple[str, ...]]:
        """Return all recorded entries as tuples of strings."""
        marker_names = storage.list_dir(self.spark, self.folder)
        return {
            tuple(unquote(part) for part in name.split(",")) for name in marker_names
        }

    def record(self, *key_parts: object) -> None:
        """Record an entry. This operation is idempotent."""
        marker_name = ",".join(quote(str(part), safe="") for part in key_parts)
        storage.touch(self.spark, f"{self.folder}/{marker_name}")

    def once(self, name: str, step: Callable[[], object]) -> None:
        """Run and record ``step`` unless it is already recorded. It must be safe to retry after an interruption."""
        if (name,) not in self.entries():
            step()
            self.record(name)


@dataclass(frozen=True)
class HighWaterMark:
    """Tracks the highest value recorded in ``folder``, such as a stream's last completed batch ID.

    Markers are stored in a directory tree by digit prefix, so finding the highest takes five small
    directory listings regardless of the number of markers.
    """

    spark: SparkSession
    folder: str

    def record(self, value: int) -> None:
        """Record a value. This operation is idempotent."""
        storage.touch(
            self.spark,
            "/".join([self.folder, *wrap(f"{value:0{_DIGITS}d}", _DIGITS_PER_FOLDER)]),
        )

    def highest(self) -> int:
        """Return the highest recorded value, or -1 if there is none."""
        return self._highest_below(self.folder, "")

    def _highest_below(self, directory: str, prefix: str) -> int:
        if len(prefix) == _DIGITS:
            return int(prefix)
        # Backtrack past empty directories, left when a job is interrupted before writing their first marker.
        for name in filter(
            str.isdigit, reversed(storage.list_dir(self.spark, directory))
        ):
            if (
                value := self._highest_below(f"{directory}/{name}", prefix + name)
            ) >= 0:
                return value
        return -1
