"""Atomic dataset commits using immutable directories and versioned manifests.

Spark's overwrite mode deletes the old files before writing the new ones, so an interrupted job
loses the table. Here every write goes to a new directory, which becomes visible only once a small
manifest lists it as live. Readers load the latest manifest without listing directories, however
long the history is. Nothing is ever deleted. Each dataset supports only one writer at a time.
"""

import json
import uuid
from dataclasses import asdict, dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter, SparkSession

from chargehouse.storage import files


@dataclass(frozen=True)
class Snapshot:
    """A version of a dataset. Snapshot 0 is the empty state before the first write.

    `label` identifies the input of the write. `folders` lists the live data directories, relative
    to the dataset root. `changed` maps each partition to the last version that modified its rows.
    """

    number: int = 0
    label: str | None = None
    folders: list[str] = field(default_factory=list)
    changed: dict[str, int] = field(default_factory=dict)


class SnapshotLog:
    """The snapshot history of the dataset in `folder`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._hint = f"{folder}/_manifests/latest"

    def latest(self) -> Snapshot:
        """Return the latest snapshot, checking past the version hint in case it is stale or partial."""
        try:
            version = int(files.read_text(self.spark, self._hint) or 0)
        except Py4JJavaError:
            version = 0
        while files.exists(self.spark, self._manifest(version + 1)):
            version += 1
        if not version:
            return Snapshot()
        return Snapshot(
            **json.loads(files.read_text(self.spark, self._manifest(version)))
        )

    def save(self, writer: DataFrameWriter, version: int, suffix: str = "") -> str:
        """Save `writer` to a new directory for `version`, and return its relative path."""
        name = f"edition={version:09d}-{uuid.uuid4().hex[:12]}{suffix}"
        writer.save(f"{self.folder}/{name}")
        return name

    def commit(self, snapshot: Snapshot) -> None:
        """Commit `snapshot` as the latest. Fails if another job has already committed that version."""
        files.write_text_atomically(
            self.spark, self._manifest(snapshot.number), json.dumps(asdict(snapshot))
        )
        files.write_text(self.spark, self._hint, str(snapshot.number))

    def obsolete(self) -> list[str]:
        """List superseded and orphaned directories, excluding those of an in-progress write."""
        latest = self.latest()
        live_names = {folder.partition("/")[0] for folder in latest.folders}
        names = map(files.base_name, files.glob(self.spark, f"{self.folder}/edition=*"))
        next_prefix = f"edition={latest.number + 1:09d}"
        return [
            f"{self.folder}/{name}"
            for name in names
            if name < next_prefix and name not in live_names
        ]

    def _manifest(self, version: int) -> str:
        return f"{self.folder}/_manifests/{version:09d}.json"
