"""Directories for outputs and intermediate tables, on storage shared by all executors."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fundatlas.session import is_local

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# A thread-local property that Spark propagates to the threads and streaming queries it starts.
_SCRATCH_LABEL_KEY = "fundatlas.scratch.label"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="fundatlas-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new, unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/fundatlas/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Delete the tables written by ``materialize`` within the block when it exits, even on error.

    Write or consume every result inside the block. Each block gets its own scratch directory, and only
    that directory is deleted; job outputs are stored elsewhere.
    """
    label = f"scratch-{uuid.uuid4().hex}"
    sc = spark.sparkContext
    scratch_dir = spark._jvm.org.apache.hadoop.fs.Path(
        f"{get_shared_dir(spark)}/fundatlas/{label}"
    )
    fs = scratch_dir.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    fs.mkdirs(scratch_dir)
    outer_label = sc.getLocalProperty(_SCRATCH_LABEL_KEY)
    sc.setLocalProperty(_SCRATCH_LABEL_KEY, label)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCRATCH_LABEL_KEY, outer_label)
        fs.delete(scratch_dir, True)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once by writing it to the shared directory and reading it back.

    This truncates its lineage, survives executor loss and gives downstream joins accurate size statistics. The
    table is deleted when the innermost enclosing ``scratch_space`` exits, or kept indefinitely if there is none.
    """
    scratch_label = df.sparkSession.sparkContext.getLocalProperty(_SCRATCH_LABEL_KEY)
    path = new_scratch_path(
        df.sparkSession, f"{scratch_label}/{label}" if scratch_label else label
    )
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _glob(spark: SparkSession, pattern: str) -> Sequence:
    """Return the Hadoop file statuses matching a glob pattern, on any file system that Spark can read."""
    glob_path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    return (
        glob_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        ).globStatus(glob_path)
        or []
    )


def list_matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the existing paths that match a glob pattern."""
    return [status.getPath().toString() for status in _glob(spark, pattern)]


def has_non_spark_files(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` holds anything other than Spark part files, partition directories and marker files."""
    matches = _glob(spark, path)
    if not matches:
        return False
    spark_files = _glob(spark, path + "/{part-*,*=*,_SUCCESS,_temporary,.*.crc}")
    if any(status.isFile() for status in matches) or len(
        _glob(spark, path + "/*")
    ) > len(spark_files):
        return True
    return has_non_spark_files(spark, path + "/*=*")


def change_part_suffix(
    spark: SparkSession, output_dir: str, old_suffix: str, new_suffix: str
) -> None:
    """Rename the part files just committed to ``output_dir`` so that their extension matches their actual format."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(output_dir).getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    for status in fs.listStatus(hadoop_path(output_dir)):
        part = status.getPath()
        if part.getName().endswith(old_suffix):
            if not fs.rename(
                part,
                hadoop_path(
                    part.getParent(),
                    part.getName().removesuffix(old_suffix) + new_suffix,
                ),
            ):
                raise OSError(f"Could not rename {part.toString()}")
