"""Directory and small-file helpers that use Hadoop's FileSystem API to work on any storage Spark supports."""

import re
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_SMALL_FILE_BYTES = 64 * 2**20


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that readers treat the path literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def find_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted glob matches under ``folder``, or an empty list if it does not exist."""
    fs, glob_path = _resolve(spark, f"{literal_path(folder)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(glob_path) or []
    )


def next_run_folder(spark: SparkSession, output_dir: str) -> str:
    """Return the next ``run-NNNN`` path in ``output_dir``, so that previous runs are preserved."""
    matches = (
        re.search(r"/run-(\d+)$", path)
        for path in find_paths(spark, output_dir, "run-*")
    )
    latest_run = max((int(match[1]) for match in matches if match), default=0)
    return f"{output_dir}/run-{latest_run + 1:04d}"


def read_small_file(spark: SparkSession, path: str) -> str:
    """Read a UTF-8 text file of up to 64 MiB, such as a vocabulary."""
    fs, hadoop_path = _resolve(spark, path)
    size = fs.getFileStatus(hadoop_path).getLen()
    if size > _SMALL_FILE_BYTES:
        raise ValueError(
            f"{path} has {size} bytes, but at most {_SMALL_FILE_BYTES} are read at once"
        )
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def delete_on_exit(spark: SparkSession, path: str) -> None:
    """Mark a directory for deletion when the Spark JVM exits. It must have been created by this run."""
    fs, hadoop_path = _resolve(spark, path)
    fs.deleteOnExit(hadoop_path)


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
