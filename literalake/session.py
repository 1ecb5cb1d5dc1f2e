"""Session helpers: the shared work folder and per-run folders inside it.

Jobs that must write (layers, exports, stream sinks, checkpoints) put their files in a
folder named by the session setting ``spark.checkpoint.dir``: on a cluster that is a
shared, fault-tolerant file system every executor can reach. Each run takes its own
fresh sub-folder, so concurrent or repeated runs never collide.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def scratch_root(spark: SparkSession) -> str:
    """The shared work folder the session names in ``spark.checkpoint.dir``."""
    root = spark.conf.get(CHECKPOINT_SETTING, None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise RuntimeError(f"set {CHECKPOINT_SETTING} to a shared folder before running jobs that write")
    return root.rstrip("/")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders directly under ``path`` (empty when it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()]


def total_bytes(spark: SparkSession, path: str) -> int:
    """Bytes of all files under ``path`` (0 when it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return 0
    return int(fs.getContentSummary(jpath).getLength())


@dataclass(frozen=True)
class RunFolder:
    """A folder created by this run under the shared work folder.

    Only paths inside a folder the run created itself may be removed through it.
    """

    root: str

    @classmethod
    def create(cls, spark: SparkSession, name: str) -> "RunFolder":
        root = f"{scratch_root(spark)}/literalake/{name}-{uuid.uuid4().hex[:12]}"
        fs, jpath = _fs(spark, root)
        fs.mkdirs(jpath)
        return cls(root)

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def remove(self, spark: SparkSession, *parts: str) -> bool:
        """Delete a path inside this run's own folder."""
        if not parts:
            raise ValueError("refusing to remove the run folder itself")
        fs, jpath = _fs(spark, self.path(*parts))
        return bool(fs.delete(jpath, True))
