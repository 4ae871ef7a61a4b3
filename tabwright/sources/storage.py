"""Durable storage: checkpoints and atomic writes.

Outputs are written to a hidden staging path and then renamed, so an interrupted job never leaves a partial
output. Nothing is overwritten, and only a ``Workspace``'s own scratch folder is ever deleted.
All paths are accessed through the Hadoop FileSystem API.
"""

from __future__ import annotations

import posixpath
import re
import tempfile
import uuid
import warnings
from collections.abc import Callable
from contextlib import closing
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tabwright.runtime import run_concurrently

COMMIT_MARKER = "_SUCCESS"
OUTPUT_DIR_KEY = "spark.tabwright.output.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only for local sessions, which fall back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="tabwright-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def output_root(spark: SparkSession) -> str:
    """Return the default output root: ``spark.tabwright.output.dir``, or else a folder in the warehouse.

    Spark's default warehouse is ignored because it is local to one machine's working directory. If neither
    is set, a local session uses a temporary folder and a cluster falls back to the shared checkpoint folder.
    """
    if not spark.conf.get(OUTPUT_DIR_KEY, None):
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if not re.fullmatch(r"file:.*/spark-warehouse/?", warehouse):
            root = posixpath.join(warehouse, "tabwright-outputs")
        elif re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            root = tempfile.mkdtemp(prefix="tabwright-outputs-")
        else:
            root = posixpath.join(get_shared_dir(spark), "outputs")
            warnings.warn(
                f"outputs in {root} may expire with the checkpoints; set {OUTPUT_DIR_KEY}",
                stacklevel=2,
            )
        spark.conf.set(OUTPUT_DIR_KEY, root)
    return spark.conf.get(OUTPUT_DIR_KEY)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def _new_scratch_path(spark: SparkSession, prefix: str) -> str:
    get_shared_dir(spark)
    return posixpath.join(
        spark.sparkContext.getCheckpointDir(), f"{prefix}-{uuid.uuid4().hex}"
    )


def _parquet_round_trip(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint_as_table(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` as Parquet, so that the optimizer has accurate size statistics and can prune columns."""
    return _parquet_round_trip(df, _new_scratch_path(df.sparkSession, "table"))


class Workspace:
    """Context manager that stores intermediate tables in a new scratch folder and deletes it on exit.

    Results needed after the ``with`` block must be stored elsewhere, for example with ``checkpoint_as_table``.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = _new_scratch_path(spark, "work")

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_) -> None:
        fs, folder = _get_fs_and_path(self._spark, self._folder)
        fs.delete(folder, True)

    def new_path(self) -> str:
        """Return a new unique path inside the workspace."""
        return posixpath.join(self._folder, uuid.uuid4().hex)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet in the workspace, so that it survives executor loss."""
        return _parquet_round_trip(df, self.new_path())


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _new_staging_path(target) -> str:
    return posixpath.join(target.getParent().toString(), f".staging-{uuid.uuid4().hex}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so that it resolves identically in every process."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of all files under ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether the output at ``path`` has a commit marker."""
    return exists(spark, posixpath.join(path, COMMIT_MARKER))


def list_committed_outputs(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the committed outputs directly under ``folder``."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    visible_names = (name for name in names if not name.startswith((".", "_")))
    return sorted(
        name
        for name in visible_names
        if is_committed(spark, posixpath.join(folder, name))
    )


def write_atomically(
    spark: SparkSession, path: str, write: Callable[[str], None]
) -> None:
    """Call ``write`` with a hidden staging folder, then commit by renaming that folder to ``path``."""
    fs, target = _get_fs_and_path(spark, path)
    if fs.exists(target):
        raise FileExistsError(
            f"{path} exists already, and outputs are never overwritten"
        )
    staging = _new_staging_path(target)
    write(staging)
    fs.createNewFile(_get_fs_and_path(spark, posixpath.join(staging, COMMIT_MARKER))[1])
    if fs.exists(target) or not fs.rename(_get_fs_and_path(spark, staging)[1], target):
        raise OSError(f"could not publish {staging} as {path}")


def write_bytes_once(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically write a small file to ``path`` without running a Spark job. No-op if the file exists."""
    fs, target = _get_fs_and_path(spark, path)
    if fs.exists(target):
        return
    staging = _get_fs_and_path(spark, _new_staging_path(target))[1]
    with closing(fs.create(staging, False)) as stream:
        stream.write(bytearray(content))
    if not fs.rename(staging, target):
        raise OSError(f"could not publish {path}")


def write_text_once(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` as UTF-8 using ``write_bytes_once``."""
    write_bytes_once(spark, path, text.encode())


def materialize(
    spark: SparkSession, build: Callable[[], DataFrame], path: str
) -> DataFrame:
    """Read the Parquet table at ``path``, building and writing it first if it is not yet committed."""
    if is_committed(spark, path):
        return spark.read.parquet(path)
    df = build()
    write_atomically(spark, path, df.write.parquet)
    return spark.read.schema(df.schema).parquet(path)


class OutputFolder:
    """The output folder of a single job run.

    Rerunning the job with the same ``path`` resumes it: committed outputs are reused and missing
    ones are written. If no path is given, the run uses a new folder under ``output_root``.
    """

    def __init__(self, spark: SparkSession, path: str | None, job: str) -> None:
        self.spark = spark
        self.root = path or posixpath.join(
            output_root(spark), f"{job}-{uuid.uuid4().hex}"
        )

    def path(self, name: str) -> str:
        """Return the path of output ``name``."""
        return posixpath.join(self.root, name)

    def has(self, name: str) -> bool:
        """Return whether output ``name`` is committed."""
        return is_committed(self.spark, self.path(name))

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Read table ``name``, materializing it first if it is not yet committed."""
        return materialize(self.spark, build, self.path(name))

    def tables(self, **builders: Callable[[], DataFrame]) -> dict[str, DataFrame]:
        """Materialize independent tables concurrently and return them by name."""
        return dict(
            zip(
                builders,
                run_concurrently(
                    self.spark,
                    *[partial(self.table, *entry) for entry in builders.items()],
                ),
            )
        )

    def once(self, name: str, write: Callable[[str], None]) -> str:
        """Return the path of output ``name``, first calling ``write`` to write and commit it if needed."""
        if not self.has(name):
            write(self.path(name))
        return self.path(name)
