"""Atomic commits on plain files using a version log.

Overwriting a folder destroys the old contents before the new ones exist. Instead, every write goes
to a new folder and, once complete, is committed by a small numbered JSON file that points to it.
Readers use the latest version file, so they never see a partial write. Writes never delete data,
so an in-progress reader can finish on the version it started with.
"""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

from stayline.sources.files import Folder


def _file_name(version_number: int) -> str:
    return f"{version_number:012d}.json"


class VersionLog:
    """The commit log of one table, export or model. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._log = Folder(spark, f"{self.path}/_versions")
        self._newest_seen: dict[str, Any] | None = None

    def _read(self, file_name: str) -> dict[str, Any]:
        return json.loads(self._log.read_text(file_name))

    def latest(self) -> dict[str, Any] | None:
        """Return the latest version's metadata, including ``number``, or None if the log is empty.

        The log folder is listed once. Later calls only probe for the next version number.
        """
        version = self._newest_seen
        if version is None or not self._log.exists(_file_name(version["number"])):
            latest_file = self._log.last_name("[0-9]*.json")
            version = None if latest_file is None else self._read(latest_file)
        while version and self._log.exists(
            next_file := _file_name(version["number"] + 1)
        ):
            version = self._read(next_file)
        self._newest_seen = version
        return version

    def retain(self, num_versions: int) -> tuple[list[dict[str, Any]], list[str]]:
        """Delete expired versions that were published by this instance.

        Returns the latest ``num_versions`` versions and the paths of any older ones that remain.
        """
        file_names = self._log.names()
        stale_files = [
            name for name in file_names[:-num_versions] if not self._log.discard(name)
        ]
        stale_paths = [f"{self._log.path}/{name}" for name in stale_files]
        return [self._read(name) for name in file_names[-num_versions:]], stale_paths

    def current(self) -> dict[str, Any]:
        """Return the latest version, raising ``FileNotFoundError`` if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"Nothing has been published at {self.path}")
        return version

    @staticmethod
    def new_folder() -> str:
        """Generate a unique name for a data folder under ``path``."""
        return f"data-{uuid.uuid4().hex}"

    def publish(self, previous: dict[str, Any] | None, **description: Any) -> None:
        """Commit the version after ``previous``; fails if another writer has already done so."""
        number = 1 if previous is None else previous["number"] + 1
        self._log.write_text(
            _file_name(number), json.dumps({**description, "number": number})
        )
