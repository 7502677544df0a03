"""Write-then-publish commit protocol for replacing stored outputs atomically.

Spark's overwrite mode deletes the old files before the new ones exist. Instead, new data is written to a new
directory under ``data/``, and a small numbered JSON manifest under ``releases/`` then marks it as current. An
interrupted run leaves the previous release current, and existing files are never modified or deleted.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from keelwatch.sources import filesystem


@dataclass(frozen=True)
class VersionedOutput:
    """An output stored as a sequence of numbered releases."""

    spark: SparkSession
    root: str

    def current(self) -> dict | None:
        """Return the latest manifest, or ``None`` before the first release."""
        # Versions are contiguous, so binary search finds the latest without listing a stream's thousands of manifests.
        upper_bound = 1
        while not self._is_unused(upper_bound):
            upper_bound *= 2
        latest = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=self._is_unused
            )
            - 1
        )
        return (
            json.loads(filesystem.read_text(self.spark, self._record(latest)))
            if latest
            else None
        )

    def publish(self, manifest: dict, previous: dict | None) -> None:
        """Publish a manifest as the release after ``previous``. Fail if another writer has published since."""
        version = previous["number"] + 1 if previous else 1
        content = json.dumps({**manifest, "number": version}, indent=1)
        filesystem.write_text(self.spark, self._record(version), content)

    def new_folder(self) -> str:
        """Return a unique data directory path, relative to the root."""
        return f"data/{uuid.uuid4().hex}"

    @contextmanager
    def publishing(self) -> Iterator[str]:
        """Yield a directory to write to, and publish it if the block exits without an error."""
        previous = self.current()
        data_dir = self.new_folder()
        yield f"{self.root}/{data_dir}"
        self.publish({"folder": data_dir}, previous)

    def current_folder(self) -> str:
        """Return the directory most recently published through :meth:`publishing`."""
        manifest = self.current()
        if manifest is None:
            raise FileNotFoundError(f"Nothing has been published in {self.root}")
        return f"{self.root}/{manifest['folder']}"

    def _record(self, version: int) -> str:
        return f"{self.root}/releases/{version:010d}.json"

    def _is_unused(self, version: int) -> bool:
        return not filesystem.exists(self.spark, self._record(version))
