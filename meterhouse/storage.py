"""Hadoop file system utilities and scratch storage shared by all executors."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

_RUN_ID = uuid.uuid4().hex
_PARALLEL_MOVES = 8
_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


class Storage:
    """List and move files, and manage small marker files, on the file system of `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        self._drafts: set[str] = set()

    def qualify(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        statuses = self._fs.globStatus(self._path(pattern)) or []
        return sorted(status.getPath().toString() for status in statuses)

    def _stamp(self, status) -> tuple[int, int]:
        files = (
            list(self._fs.listStatus(status.getPath()))
            if status.isDirectory()
            else [status]
        )
        last_modified = max((file.getModificationTime() for file in files), default=0)
        return last_modified, sum(file.getLen() for file in files)

    def stamp(self, path: str) -> tuple[int, int]:
        """Return the latest modification time and total size of a file or a directory's files."""
        return self._stamp(self._fs.getFileStatus(self._path(path)))

    def stamps(self, pattern: str) -> dict[str, tuple[int, int]]:
        statuses = self._fs.globStatus(self._path(pattern)) or []
        return {status.getPath().toString(): self._stamp(status) for status in statuses}

    def names(self, directory: str, pattern: str = "*") -> list[str]:
        """Return the sorted entry names in `directory`, or an empty list if it does not exist."""
        return [path.rsplit("/", 1)[1] for path in self.glob(f"{directory}/{pattern}")]

    def modification_times(self, directory: str) -> dict[str, float]:
        """Return each entry's modification time, in seconds on the file system's clock."""
        entries = self._fs.listStatus(self._path(directory))
        return {
            entry.getPath().getName(): entry.getModificationTime() / 1000
            for entry in entries
        }

    def touch(self, path: str) -> None:
        self._fs.create(self._path(path), True).close()

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        self.make_folder(target.rpartition("/")[0])
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot move {source} to {target}")

    def move_all(self, moves: Iterable[tuple[str, str]]) -> None:
        """Move files in parallel, because each move is a copy on an object store."""
        with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
            list(pool.map(lambda move: self.move(*move), moves))

    def create(self, path: str, text: str = "") -> None:
        """Create a small text file, failing if it already exists."""
        if self.exists(path):
            raise FileExistsError(path)
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def new_draft(self, parent: str, prefix: str = "draft") -> str:
        """Return a unique temporary path under `parent` that `discard` is allowed to delete."""
        temp_path = f"{parent}/{prefix}-{uuid.uuid4().hex[:16]}"
        self._drafts.add(temp_path)
        return temp_path

    def discard(self, temp_path: str) -> None:
        """Delete a path returned by this instance's `new_draft`; reject any other path."""
        self._drafts.remove(temp_path)
        self._fs.delete(self._path(temp_path), True)

    def make_run_folder(self, parent: str) -> str:
        """Create a per-process directory under `parent` that is deleted on exit."""
        run_dir = self._path(f"{parent}/meterhouse-{_RUN_ID}")
        self._fs.mkdirs(run_dir)
        self._fs.deleteOnExit(run_dir)
        return run_dir.toString()


def get_task_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified path to an Arrow file system and path.

    Python tasks cannot access Hadoop's file system. Locally mounted files are memory-mapped.
    """
    if path.startswith(("file:", "/")):
        return fs.LocalFileSystem(use_mmap=True), "/" + path.removeprefix(
            "file:"
        ).lstrip("/")
    return fs.FileSystem.from_uri(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="meterhouse-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path under `spark.checkpoint.dir`, which lasts until the process or scope ends."""
    checkpoint_dir = _get_checkpoint_dir(spark)
    storage = Storage(spark, checkpoint_dir)
    path = storage.new_draft(storage.make_run_folder(checkpoint_dir), prefix)
    if (scope := _scratch_scope.get()) is not None:
        scope.callback(storage.discard, path)
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch data that the current thread created inside the block."""
    with ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to shared scratch storage and read it back, so it is computed only once.

    The result survives executor loss and gives the planner accurate size statistics: a join
    broadcasts it only if it is small, and otherwise shuffles it with skew handling.
    """
    spark = df.sparkSession
    path = scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
