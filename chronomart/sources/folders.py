"""Directory operations on Spark's configured file system, via the Hadoop FileSystem API."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import closing

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Marker file that Spark's output committer creates after a successful write.
SUCCESS_MARKER = "_SUCCESS"

# Writer option that enables the success marker even if the cluster has disabled it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class Folder:
    """A folder on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, independent of the working directory."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def is_folder(self) -> bool:
        fs, path = self._resolve()
        return fs.getFileStatus(path).isDirectory()

    def create(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)

    def names(self) -> Iterator[str]:
        """Lazily list the names of the files and folders directly under this folder."""
        fs, path = self._resolve()
        statuses = fs.listStatusIterator(path)
        while statuses.hasNext():
            yield statuses.next().getPath().getName()

    def is_empty(self) -> bool:
        return not any(self.names())

    def total_bytes(self) -> int:
        """Return the total size of all files under this folder, recursively."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def any_data_file(self) -> str | None:
        """Return the name of any data file directly under this folder, or ``None`` if there is none."""
        return next(
            (name for name in self.names() if not name.startswith(("_", "."))), None
        )

    def is_complete(self) -> bool:
        """Return whether the success marker exists, meaning the last write completed."""
        return (self / SUCCESS_MARKER).exists()

    def mark_complete(self) -> None:
        fs, marker_path = (self / SUCCESS_MARKER)._resolve()
        fs.createNewFile(marker_path)

    def read_parquet(self, **options: bool) -> DataFrame | None:
        """Read the folder as Parquet with an inferred schema. Return ``None`` if it has no data files."""
        try:
            return self.spark.read.parquet(self.path, **options)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return None

    def note(self, name: str) -> dict:
        """Read a JSON metadata file. Return an empty dict if it is missing or partially written."""
        fs, path = (self / f"_notes/{name}.json")._resolve()
        if not fs.exists(path):
            return {}
        with closing(fs.open(path)) as file:
            try:
                return json.loads(file.readAllBytes())
            except json.JSONDecodeError:
                return {}

    def notes(self) -> dict[str, dict]:
        """Return the contents of all non-empty metadata files, keyed by name."""
        files = (self / "_notes").names() if (self / "_notes").exists() else ()
        names = [file.removesuffix(".json") for file in files if file.endswith(".json")]
        return {name: metadata for name in names if (metadata := self.note(name))}

    def write_note(self, name: str, metadata: dict) -> None:
        fs, path = (self / f"_notes/{name}.json")._resolve()
        with closing(fs.create(path, True)) as file:
            file.write(json.dumps(metadata).encode())

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
