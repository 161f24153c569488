"""Folder operations on any Hadoop-compatible file system, and shared scratch storage.

Output is written to a hidden staging path and renamed into place, so readers never see partial writes. Output is
never deleted: a replaced folder is archived under `_replaced` so that a bad run can be rolled back.

A rename cannot overwrite a folder, so a replacement is first committed by renaming it into `_incoming`, and then
swapped in. If a job stops in between, `latest` still finds the replacement and `finish_swaps` completes the swap.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable
from contextlib import closing
from contextvars import ContextVar
from functools import cache, cached_property
from hashlib import sha256
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Unlike Spark's default, this codec also compresses non-repetitive text, such as UUIDs.
HIGH_COMPRESSION_CODEC = "zstd"

# Tables materialized by this thread within the innermost active `materialize_and_clean_up` call.
_SCRATCH_TABLES: ContextVar[list[Folder]] = ContextVar("working_tables")


class Folder:
    """A path accessible to all executors. `folder / "name"` returns a child path."""

    def __init__(
        self, spark: SparkSession, path: str, parent: Folder | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self._parent = parent

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}", self)

    @property
    def parent(self) -> Folder:
        return self._parent or Folder(self.spark, self.uri.rpartition("/")[0] + "/")

    @property
    def uri(self) -> str:
        """The absolute path with its scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def tag(self) -> str:
        """A short hash of the URI, used by the job that owns this folder to label its writes elsewhere."""
        return sha256(self.uri.encode()).hexdigest()[:16]

    @cached_property
    def _path_class(self):
        return (
            self._parent._path_class
            if self._parent
            else getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")
        )

    @cached_property
    def _hadoop_path(self):
        return self._path_class(self.path)

    @property
    def _incoming(self) -> Folder:
        return self.parent / "_incoming" / self.name

    @cached_property
    def _file_system(self):
        if self._parent:
            return self._parent._file_system
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def reachable(self, create: bool = False) -> bool:
        """Return whether the folder exists or, with `create`, could be created. File system errors return False."""
        try:
            return (self.create() if create else self).exists()
        except (Py4JJavaError, IllegalArgumentException):
            return False

    def is_empty(self) -> bool:
        """Return whether the folder exists and has no children, including hidden ones."""
        return (
            self.exists() and len(self._file_system.listStatus(self._hadoop_path)) == 0
        )

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted names of the non-hidden children that start with `prefix`."""
        if not self.exists():
            return []
        statuses = self._file_system.listStatus(self._hadoop_path)
        names = (statuses[index].getPath().getName() for index in range(len(statuses)))
        return sorted(
            name for name in names if name.startswith(prefix) and name[0] not in "._"
        )

    def create(self) -> Folder:
        self._file_system.mkdirs(self._hadoop_path)
        return self

    def move_to(self, destination: Folder) -> None:
        """Rename to `destination`, archiving any existing content in the sibling `_replaced` folder."""
        destination._finish_swap()
        if destination.exists():
            self._rename(destination._incoming)
            destination._finish_swap()
        else:
            self._rename(destination)

    def latest(self) -> Folder:
        """Return the folder to read from: the pending replacement if there is one, otherwise this folder."""
        return self._incoming if self._incoming.exists() else self

    def finish_swaps(self) -> None:
        """Complete any swaps of this folder's children that an interrupted job left pending."""
        for name in (self / "_incoming").names():
            (self / name)._finish_swap()

    def _finish_swap(self) -> None:
        if self._incoming.exists():
            if self.exists():
                self._rename(self.parent / "_replaced" / f"{self.name}-{uuid4().hex}")
            self._incoming._rename(self)

    def _rename(self, destination: Folder) -> None:
        destination.parent.create()
        if not self._file_system.rename(self._hadoop_path, destination._hadoop_path):
            raise OSError(f"Could not rename {self.path} to {destination.path}")

    def draft(self) -> Folder:
        """Return a unique hidden staging path inside this folder for uncommitted output."""
        return self / "_drafts" / uuid4().hex

    def publish(self, write_fn: Callable[[str], None]) -> None:
        """Call `write_fn` with a staging path, then atomically replace this folder with its output."""
        staging_dir = self.parent.draft()
        write_fn(staging_dir.path)
        staging_dir.move_to(self)

    def publish_once(self, write_fn: Callable[[str], None]) -> None:
        """Like `publish`, but skip the write if an earlier attempt already published the folder."""
        if not self.exists():
            self.publish(write_fn)

    def publish_partitions(
        self, write_fn: Callable[[str], None], partitions_to_clear: Iterable[str] = ()
    ) -> None:
        """Overwrite only the partitions that `write_fn` produces, each one atomically.

        Partitions in `partitions_to_clear` are emptied if `write_fn` has no rows for them.
        """
        staging_dir = self.draft()
        write_fn(staging_dir.path)
        for name in sorted({*staging_dir.names(), *partitions_to_clear}):
            (staging_dir / name).create().move_to(self / name)

    def publish_text(self, name: str, text: str) -> None:
        """Atomically write a small text file to this folder."""
        staging_file = self.draft()
        stream = self._file_system.create(staging_file._hadoop_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        staging_file.move_to(self / name)

    def has_text(self, name: str) -> bool:
        return (self / name).latest().exists()

    def read_text(self, name: str) -> str:
        stream = self._file_system.open((self / name).latest()._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_table(self, rows: DataFrame) -> DataFrame:
        """Overwrite this folder with `rows` as Parquet and return a DataFrame over the written files."""
        self.publish(rows.write.parquet)
        return self.read_table(rows.schema)

    def read_table(self, schema: StructType | str) -> DataFrame:
        """Read this folder as Parquet, returning an empty DataFrame if it does not exist."""
        return self.spark.read.schema(schema).parquet(
            *([self.path] if self.exists() else [])
        )

    def count_rows(self) -> int:
        """Count the rows of the Parquet files directly in this folder, reading only their footers."""
        input_file_class = getattr(
            self.spark._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
        )
        reader_class = getattr(
            self.spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
        )
        hadoop_conf = self.spark._jsc.hadoopConfiguration()
        row_count = 0
        for name in self.names():
            with closing(
                reader_class.open(
                    input_file_class.fromPath((self / name)._hadoop_path, hadoop_conf)
                )
            ) as reader:
                row_count += reader.getRecordCount()
        return row_count


def scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """A new path under `spark.checkpoint.dir`. Only a local session may do without that setting."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root and sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return (
        Folder(spark, root or _create_local_scratch_dir())
        / f"feedmill-{purpose}-{uuid4().hex}"
    )


@cache
def _create_local_scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="feedmill-")


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write `rows` to shared scratch storage and read them back.

    This truncates the lineage in a way that survives executor loss, and gives Spark actual size statistics
    for deciding whether to broadcast the result.
    """
    table = scratch_folder(rows.sparkSession, "table")
    rows.write.parquet(table.path, compression=compression)
    _SCRATCH_TABLES.get([]).append(table)
    return rows.sparkSession.read.schema(rows.schema).parquet(table.path)


def materialize_and_clean_up(build_fn: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `build_fn`, then delete the intermediate tables that it materialized.

    This limits a long job to one step's intermediate tables at a time. They must not be used outside `build_fn`.
    Tables created before the call or by other threads are kept, and nothing is deleted unless the result is written.
    """
    intermediate_tables: list[Folder] = []
    token = _SCRATCH_TABLES.set(intermediate_tables)
    try:
        rows = build_fn()
    finally:
        _SCRATCH_TABLES.reset(token)
    result_df = materialize(rows)
    for table in intermediate_tables:
        table._file_system.delete(table._hadoop_path, True)
    return result_df
