"""Multi-table file commits with crash recovery.

New files are written to a staging directory, and the planned moves are recorded in a write-ahead journal
before being applied. The next writer first completes any pending moves. Files are never deleted, and only
one writer is supported at a time.
"""

from __future__ import annotations

import json
import uuid

from carelake.sources.filesystem import Folder
from carelake.sources.tables import DRAFTS, SUPERSEDED

_JOURNAL_DIR = "_changes"


def list_data_files(root: Folder, table: str) -> list[str]:
    """List a table's file or partition paths, excluding marker files. Paths in this module are relative to `root`."""
    return [
        f"{table}/{name}"
        for name in root.subfolder(table).names()
        if not name.startswith(("_", "."))
    ]


class FileChangeSet:
    """A set of files to add to or archive from the tables under `root`."""

    def __init__(self, root: Folder) -> None:
        self.root = root
        self._id = uuid.uuid4().hex
        self._journal = root.subfolder(_JOURNAL_DIR)
        self._added: list[tuple[str, str]] = []
        self._retired: list[tuple[str, str]] = []
        self._last = max(
            (int(name) for name in self._journal.names() if name.isdigit()), default=0
        )
        if self._last:
            self._finish(self._last)

    def draft(self, name: str) -> str:
        """Return a staging path where new files are not visible to readers."""
        return f"{DRAFTS}/{self._id}/{name}"

    def add(self, staging_dir: str, table: str, prefix: str = "") -> list[str]:
        """Queue staged files to be moved into a table on commit, and return their staging paths."""
        staged_files = list_data_files(self.root, staging_dir)
        self._added += [
            (file, f"{table}/{prefix}{file.rpartition('/')[2]}")
            for file in staged_files
        ]
        return staged_files

    def retire(self, path: str) -> None:
        """Queue a file or an entire table to be archived in `_superseded` on commit."""
        self._retired.append((path, f"{SUPERSEDED}/{self._id}/{path}"))

    def replace(self, staging_dir: str, table: str) -> None:
        """Queue staged files to replace all of the table's files on commit."""
        for file in list_data_files(self.root, table):
            self.retire(file)
        self.add(staging_dir, table)

    def commit(self, **metadata: object) -> None:
        """Journal and apply the queued moves. Additions are applied first, so a table is never left without files."""
        self._journal.create(
            str(self._last + 1),
            json.dumps({"moves": self._added + self._retired, **metadata}),
        )
        self._finish(self._last + 1)

    def latest_note(self, key: str, default: object) -> object:
        """Return the metadata value for `key` from the latest prior commit that set it, or `default` if none did."""
        records = map(self._record, range(self._last, 0, -1))
        return next((record[key] for record in records if key in record), default)

    def _record(self, version: int) -> dict:
        with self._journal.open_lines(str(version)) as lines:
            return json.loads(next(lines))

    def _finish(self, version: int) -> None:
        if not self._journal.has(f"{version}.done"):
            for source, target in self._record(version)["moves"]:
                if self.root.has(source) and not self.root.has(target):
                    self.root.move(source, target)
            self._journal.create(f"{version}.done", "")
