"""Directory operations and atomic commits on any file system that Spark supports.

Output is written to a hidden staging directory (a ``Draft``) and renamed into place, so readers never see
a partial write. Like Spark's streaming checkpoints, this requires atomic renames and one writer per directory.
Nothing is ever overwritten, and only directories staged by this process can be deleted.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        fs, path = self._locate()
        return fs.exists(path)

    def create(self) -> None:
        fs, path = self._locate()
        fs.mkdirs(path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        fs, path = self._locate()
        entries = fs.listStatus(path) if fs.exists(path) else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_json(self, name: str) -> Any:
        fs, path = (self / name)._locate()
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    @contextmanager
    def drafting(self) -> Iterator["Draft"]:
        """Yield a new hidden staging directory, and delete it if the block raises."""
        staging_dir = Draft(self.spark, f"{self.path}/_draft-{uuid.uuid4().hex}")
        staging_dir.create()
        try:
            yield staging_dir
        except Exception:
            staging_dir.remove()
            raise

    @contextmanager
    def scratch(self) -> Iterator["Draft"]:
        """Yield a temporary directory that is deleted when the block exits."""
        with self.drafting() as scratch_dir:
            yield scratch_dir
            scratch_dir.remove()

    @contextmanager
    def publishing(self, name: str) -> Iterator["Draft"]:
        """Yield a staging directory, and commit it as the subdirectory ``name`` if the block succeeds."""
        with self.drafting() as staging_dir:
            yield staging_dir
            staging_dir.move_to(self / name)

    def _locate(self) -> tuple[Any, Any]:
        """Return the Hadoop ``FileSystem`` and ``Path`` from the JVM, as PySpark has no wrappers for them."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class Draft(Folder):
    """A directory created by this process, either staged or already committed."""

    def __truediv__(self, name: str) -> "Draft":
        return Draft(self.spark, f"{self.path}/{name}")

    def write_json(self, name: str, content: Any) -> None:
        fs, path = (self / name)._locate()
        stream = fs.create(path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()

    def move_to(self, target: Folder) -> None:
        fs, path = self._locate()
        if target.exists():
            raise FileExistsError(f"another writer has published {target.path}")
        if not fs.rename(path, target._locate()[1]):
            raise OSError(f"could not publish {self.path} as {target.path}")
        self.path = target.path

    def remove(self) -> None:
        fs, path = self._locate()
        fs.delete(path, True)

    def remove_at_exit(self) -> None:
        fs, path = self._locate()
        fs.deleteOnExit(path)
