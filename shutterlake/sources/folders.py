"""Hadoop file system helpers, and scratch storage accessible to all executors."""

from __future__ import annotations

import fnmatch
import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

# Skip Hadoop's _SUCCESS marker, which this project never reads.
NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

_working_folder: ContextVar[str | None] = ContextVar("working_folder", default=None)


class Folder:
    """A wrapper for the Hadoop FileSystem operations that Spark's readers and writers do not expose."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the folder's fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._path).toString()

    def names(self, pattern: str = "*") -> list[str]:
        """List the entry names that match a glob pattern. Return an empty list if the folder does not exist."""
        if not self._files.exists(self._path):
            return []
        entries = self._files.listStatus(self._path)
        return fnmatch.filter((entry.getPath().getName() for entry in entries), pattern)

    def holds(self, name: str) -> bool:
        return self._files.exists(self._path_class(self._path, name))

    def bytes_in(self, name: str) -> int:
        return self._files.getContentSummary(
            self._path_class(self._path, name)
        ).getLength()

    def read(self, name: str) -> str:
        """Read a small text file."""
        with closing(self._files.open(self._path_class(self._path, name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        temp_name = f".{uuid.uuid4().hex}"
        self._files.mkdirs(self._path_class(self._path, name).getParent())
        with closing(
            self._files.create(self._path_class(self._path, temp_name), False)
        ) as stream:
            stream.write(text.encode())
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        if not self._files.rename(
            self._path_class(self._path, name), self._path_class(self._path, new_name)
        ):
            raise OSError(f"Could not rename {name} to {new_name} in {self.uri()}")

    def make_temporary(self) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        temp_path = self._path_class(self._path, f"scratch-{uuid.uuid4().hex}")
        self._files.mkdirs(temp_path)
        self._files.deleteOnExit(temp_path)
        return temp_path.toString()

    @contextmanager
    def temporary(self) -> Iterator[str]:
        """Create a uniquely named subfolder that is deleted when the context exits."""
        temp_path = self._path_class(self.make_temporary())
        try:
            yield temp_path.toString()
        finally:
            self._files.delete(temp_path, True)
            self._files.cancelDeleteOnExit(temp_path)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one.

    It then gets a temporary folder, which is removed when the application ends.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(Folder(spark, f"file:{tempfile.gettempdir()}").make_temporary())
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_folder: str | None = None) -> str:
    """Return ``output_folder`` if given, otherwise a new path under the shared folder."""
    folder = output_folder or f"{get_shared_folder(spark)}/output-{uuid.uuid4().hex}"
    log.info("Writing to %s", folder)
    return folder


@contextmanager
def working_space(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in this context on exit, so long-running streams do not accumulate them."""
    with Folder(spark, get_shared_folder(spark)).temporary() as folder:
        token = _working_folder.set(folder)
        try:
            yield
        finally:
            _working_folder.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to a scratch Parquet table that survives executor loss.

    Unlike a checkpoint, the table supports column pruning and gives the planner accurate size statistics. It
    is kept until the enclosing :func:`working_space` exits or, if there is none, until the application exits.
    """
    return _write(df, _new_table_path(df.sparkSession))


def tidy(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a multi-step operator to materialize its result and delete its intermediate scratch tables.

    The operator's first argument must be a DataFrame.
    """

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        path = _new_table_path(df.sparkSession)
        with working_space(df.sparkSession):
            return _write(operator(df, *args, **kwargs), path)

    return wrapper


def _new_table_path(spark: SparkSession) -> str:
    folder = (
        _working_folder.get()
        or Folder(spark, get_shared_folder(spark)).make_temporary()
    )
    return f"{folder}/{uuid.uuid4().hex}"


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.options(**NO_SUCCESS_FILE).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Truncate lineage with a reliable checkpoint in the shared folder."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()
