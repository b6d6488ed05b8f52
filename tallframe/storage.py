"""Shared storage: checkpoints, scratch directories and small files on any Hadoop file system."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``.

    Without that setting a single-machine session gets a temporary folder. A cluster does not,
    because executors could neither share that folder nor recover from it.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        sc.setCheckpointDir(configured_dir or _get_local_temp_dir(sc.master))
    return sc.getCheckpointDir()


def _get_local_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="tallframe-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_storage_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path on shared storage."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet for smaller files, column pruning and size statistics."""
    return _write_and_reload(df, new_storage_path(df.sparkSession, "table"))


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class RollingCheckpoints:
    """A sequence of Parquet checkpoints. Only the latest ``retained`` remain readable."""

    def __init__(self, retained: int = 1) -> None:
        self._retained = retained
        self._folders: list[str] = []

    def store(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df`` to shared storage, then delete checkpoints past the retention limit."""
        self._folders.append(new_storage_path(df.sparkSession, "table"))
        checkpointed_df = _write_and_reload(df, self._folders[-1])
        while len(self._folders) > self._retained:
            fs, expired_path = hadoop_path(df.sparkSession, self._folders.pop(0))
            fs.delete(expired_path, True)
        return checkpointed_df


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` JVM objects for ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        jvm_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        jvm_path,
    )


def require_empty_path(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` exists and is not an empty directory."""
    fs, jvm_path = hadoop_path(spark, path)
    if fs.exists(jvm_path) and fs.listStatusIterator(jvm_path).hasNext():
        raise FileExistsError(f"{path} is already in use")


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a UTF-8 file without running a Spark job. Never overwrites an existing file."""
    fs, jvm_path = hadoop_path(spark, path)
    if fs.exists(jvm_path):
        raise FileExistsError(path)
    with closing(fs.create(jvm_path, False)) as stream:
        stream.write(text.encode())


def read_small_file(spark: SparkSession, path: str) -> str:
    """Read a UTF-8 file, such as model metadata, without running a Spark job."""
    fs, jvm_path = hadoop_path(spark, path)
    if not fs.exists(jvm_path):
        raise FileNotFoundError(path)
    with closing(fs.open(jvm_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


class Version(NamedTuple):
    """The number and directory path of a committed version."""

    number: int
    path: str


class VersionedDirectory:
    """A directory of numbered versions that exposes only committed versions to readers.

    Nothing is overwritten: each attempt writes to a unique directory, then adds a commit marker.
    Retention applies only to versions written by this instance: it keeps the latest ``retained``,
    or all of them if ``retained`` is None.
    """

    _MARKER = "_COMPLETE"

    def __init__(
        self, spark: SparkSession, path: str, retained: int | None = 3
    ) -> None:
        self._spark = spark
        self._path = path
        self._retained = retained
        self._written_here: list[str] = []

    def complete(self, version: int | None = None) -> list[Version]:
        """List committed versions in ascending order, optionally filtered by version number."""
        dir_glob = "version-*" if version is None else f"version-{version}-*"
        fs, pattern = hadoop_path(
            self._spark, f"{self._path}/{dir_glob}/{self._MARKER}"
        )
        version_dirs = (
            marker.getPath().getParent() for marker in fs.globStatus(pattern) or []
        )
        return sorted(
            Version(int(d.getName().split("-")[1]), d.toString()) for d in version_dirs
        )

    def latest(self) -> Version | None:
        """Return the highest-numbered committed version, or None if there is none."""
        return max(self.complete(), default=None)

    def publish(self, version: int, write_fn: Callable[[str], None]) -> None:
        """Call ``write_fn`` with a new directory path, then commit it as ``version``."""
        version_dir = f"{self._path}/version-{version}-{uuid.uuid4().hex}"
        write_fn(version_dir)
        write_small_file(self._spark, f"{version_dir}/{self._MARKER}", "")
        if self._retained is None:
            return
        self._written_here.append(version_dir)
        while len(self._written_here) > self._retained:
            fs, expired_path = hadoop_path(self._spark, self._written_here.pop(0))
            fs.delete(expired_path, True)
