"""Versioned output directories, where readers see only the latest published version.

Overwriting a directory in place deletes the old data before the new data is committed. Instead,
each write goes to a new version and is published atomically by creating a small index file in it.
A failed write is never visible to readers.

The index maps each *part*, such as a partition or a table, to the version that contains it. A
version can therefore rewrite some parts and carry over the rest::

    prices/v00000001/part=202403   <- still current
                     part=202404
           v00000002/part=202404   <- replaces April
                     part=202405   <- adds May
                     _index.json
"""

import json
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from quoteloom.storage import files

_INDEX = "_index.json"
_VERSION_NAME = re.compile(r"v[0-9]{8}")


class ConcurrentWriteError(RuntimeError):
    """Raised when a draft cannot be published because another writer published first."""


@dataclass(frozen=True)
class Version:
    """A published version and its part paths. ``path`` is None if nothing is published yet."""

    path: str | None = None
    parts: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class DraftVersion:
    """An unpublished version. ``base`` is the version that was current when it was created."""

    path: str
    base: Version


@dataclass(frozen=True)
class VersionedFolder:
    """Manages the versions under ``root``. Assumes a single writer at a time."""

    spark: SparkSession
    root: str

    def current(self) -> Version:
        """Return the latest published version, a snapshot that later writes do not affect."""
        for path in self.paths():
            if files.exists(self.spark, index_path := files.join(path, _INDEX)):
                parts = json.loads(files.read_text(self.spark, index_path)).items()
                return Version(
                    path,
                    {name: files.join(self.root, rel_path) for name, rel_path in parts},
                )
        return Version()

    def paths(self) -> list[str]:
        """List all version paths, including unpublished ones, newest first."""
        names = filter(_VERSION_NAME.fullmatch, files.list_names(self.spark, self.root))
        return [files.join(self.root, name) for name in sorted(names, reverse=True)]

    def draft(self) -> DraftVersion:
        """Start the next version. Data written to it is not visible until `publish`."""
        latest_version = max(
            (int(path.rpartition("/v")[2]) for path in self.paths()), default=0
        )
        return DraftVersion(
            files.join(self.root, f"v{latest_version + 1:08d}"), self.current()
        )

    def publish(
        self, draft: DraftVersion, parts: Iterable[str] = (), kept: Iterable[str] = ()
    ) -> None:
        """Commit the draft as the current version, with the subdirectories named in ``parts``.

        Parts named in ``kept`` are carried over from the base unless the draft replaces them.
        """
        if self.current().path != draft.base.path:
            raise ConcurrentWriteError(
                f"{self.root} changed while {draft.path} was written."
            )
        part_paths = {name: draft.base.parts[name] for name in kept}
        part_paths.update({name: files.join(draft.path, name) for name in parts})
        index = {
            name: path.removeprefix(files.join(self.root, ""))
            for name, path in part_paths.items()
        }
        files.write_text_atomically(
            self.spark, files.join(draft.path, _INDEX), json.dumps(index, indent=1)
        )

    def obsolete_folders(self) -> list[str]:
        """List older versions and parts unreferenced by the current one, for retention cleanup."""
        current = self.current()
        referenced_paths = set(current.parts.values())
        obsolete = []
        for path in self.paths():
            if current.path and path < current.path:
                names = files.list_names(self.spark, path, folders_only=True)
                part_paths = {files.join(path, name) for name in names}
                obsolete += (
                    sorted(part_paths - referenced_paths)
                    if part_paths & referenced_paths
                    else [path]
                )
        return obsolete
