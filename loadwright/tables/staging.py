"""Staged writes: data is written to a staging folder next to the table, then published.

A staging folder without a manifest is a failed or already published write and is ignored. One with
a manifest is fully written, and any run that finds it must finish publishing it. For each stream
that writes to the table, a commit marker (receipt) records the last published batch so that
replays can be detected.
"""

import json
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

from loadwright.filesystem import Location, ScratchFolder
from loadwright.tables.partitions import Partition

ROWS_FOLDER = "rows"
MANIFEST_FILE = "manifest.json"


class BatchId(NamedTuple):
    """Identifies a batch across restarts. Numbers increase but reset with each new checkpoint."""

    stream_id: str
    number: int


@dataclass(frozen=True)
class StagedChange:
    """Fully written data that is ready to publish, and the partitions it replaces.

    `written` lists the partition folders that contain the staged data.
    """

    folder: Location
    batch: BatchId | None
    replaced: set[Partition]
    written: list[str]

    @classmethod
    def read(cls, folder: Location) -> Self:
        manifest = json.loads((folder / MANIFEST_FILE).read_text())
        batch = BatchId(*manifest["batch"]) if manifest["batch"] else None
        replaced = set(map(tuple, manifest["replaced"]))
        return cls(folder, batch, replaced, manifest["written"])

    @property
    def rows(self) -> Location:
        return self.folder / ROWS_FOLDER


class StagingArea:
    """Manages a table's staged changes and commit markers under `<table path>.changes`."""

    def __init__(self, table_folder: Location):
        root = Location(table_folder.spark, f"{table_folder.uri}.changes")
        self._staged = root / "staged"
        self._receipts = root / "receipts"

    def new_folder(self) -> ScratchFolder:
        return ScratchFolder(self._staged)

    def seal(
        self,
        folder: Location,
        batch: BatchId | None,
        depth: int,
        replaced: Collection[Partition],
    ) -> StagedChange:
        """Write the manifest that marks the data as complete. `depth` counts partition levels."""
        partition_paths = (folder / ROWS_FOLDER).names(depth) if depth else [""]
        manifest = {
            "batch": batch,
            "replaced": list(replaced),
            "written": partition_paths,
        }
        (folder / MANIFEST_FILE).write_text(json.dumps(manifest))
        return StagedChange.read(folder)

    def folders(self) -> list[Location]:
        return [self._staged / name for name in self._staged.names()]

    def unfinished(self) -> Iterator[StagedChange]:
        """Iterate over changes that have a manifest but were not fully published."""
        return (
            StagedChange.read(folder)
            for folder in self.folders()
            if (folder / MANIFEST_FILE).exists()
        )

    def finish(self, change: StagedChange) -> None:
        """Write the commit marker, then clean up. A crash in between only causes a republish."""
        if change.batch and not self.has_receipt(change.batch):
            self._advance_receipt(change.batch)
        (change.folder / MANIFEST_FILE).move_to(change.folder / "published.json")
        ScratchFolder.discard_if_own(change.folder)

    def has_receipt(self, batch: BatchId) -> bool:
        markers = (self._receipts / batch.stream_id).names()
        return any(int(number) >= batch.number for number in markers)

    def _advance_receipt(self, batch: BatchId) -> None:
        """Advance the stream's single commit marker, an empty folder renamed for each batch."""
        stream_folder = self._receipts / batch.stream_id
        marker = stream_folder / str(batch.number)
        if existing_markers := stream_folder.names():
            (stream_folder / existing_markers[0]).move_to(marker)
        else:
            marker.make_folder()
