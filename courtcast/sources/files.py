"""File system utilities built on the Spark session's Hadoop FileSystem API."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Name prefixes of the entries that a complete or partial job writes to its output directory.
_JOB_OUTPUT_PREFIXES = (
    "part-",
    ".part-",
    "_SUCCESS",
    "._SUCCESS",
    "_DEFINITION",
    "._DEFINITION",
    "_temporary",
)


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file rather than a directory."""
    fs, hadoop_path = resolve(spark, path)
    return fs.isFile(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a Hadoop glob pattern."""
    fs, hadoop_path = resolve(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def list_folder(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Return the paths of non-empty files in `folder` whose names start with `prefix`."""
    fs, hadoop_path = resolve(spark, folder)
    names = [
        status.getPath().getName()
        for status in fs.listStatus(hadoop_path)
        if status.getLen()
    ]
    return [f"{folder}/{name}" for name in names if name.startswith(prefix)]


@contextmanager
def staging_folder(spark: SparkSession, target: str) -> Iterator[str]:
    """Create a hidden staging directory next to `target`, on the same file system, and delete it on exit."""
    fs, target_path = resolve(spark, target)
    staging_dir = spark._jvm.org.apache.hadoop.fs.Path(
        fs.makeQualified(target_path).getParent(), f".{uuid.uuid4().hex}"
    )
    fs.mkdirs(staging_dir)
    try:
        yield staging_dir.toString()
    finally:
        fs.delete(staging_dir, True)


def concat_files(spark: SparkSession, parts: Sequence[str], target: str) -> None:
    """Concatenate non-empty `parts` into a new file `target` in the same directory. The parts may be deleted.

    File systems with native concat, such as HDFS, only relink blocks. Others copy the bytes through a fixed buffer.
    """
    fs, target_path = resolve(spark, target)
    hadoop = spark._jvm.org.apache.hadoop
    if fs.hasPathCapability(target_path, "fs.capability.paths.concat"):
        source_paths = spark.sparkContext._gateway.new_array(hadoop.fs.Path, len(parts))
        for index, part in enumerate(parts):
            source_paths[index] = hadoop.fs.Path(part)
        fs.create(target_path).close()
        fs.concat(target_path, source_paths)
        return
    with closing(fs.create(target_path)) as output_stream:
        for part in parts:
            with closing(fs.open(hadoop.fs.Path(part))) as input_stream:
                hadoop.io.IOUtils.copyBytes(input_stream, output_stream, 1 << 20)


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Rename `source` to `target`, overwriting any existing file. Atomic where the file system supports it."""
    (fs, source_path), (_, target_path) = resolve(spark, source), resolve(spark, target)
    hadoop_fs = spark._jvm.org.apache.hadoop.fs
    uri = fs.getUri()
    conf = spark._jsc.hadoopConfiguration()
    # Hadoop's LocalFileSystem can rename over an existing file, but Hive's replacement for it cannot.
    if is_local := uri.getScheme() == "file":
        fs = hadoop_fs.LocalFileSystem()
        fs.initialize(uri, conf)
    if is_local or not fs.exists(target_path):
        if not fs.rename(source_path, target_path):
            raise OSError(f"could not rename {source} to {target}")
        return
    options = spark.sparkContext._gateway.new_array(hadoop_fs.Options.Rename, 1)
    options[0] = hadoop_fs.Options.Rename.OVERWRITE
    hadoop_fs.FileContext.getFileContext(uri, conf).rename(
        source_path, target_path, options
    )


def read_text(spark: SparkSession, path: str, max_bytes: int = 2**31 - 1) -> str:
    """Read a small text file, such as a manifest, or the first `max_bytes` of a large one."""
    fs, hadoop_path = resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(max_bytes)).decode(errors="replace")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file, such as a manifest or an empty completion marker."""
    fs, hadoop_path = resolve(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing to a temporary file and renaming it."""
    write_text(spark, f"{path}.partial", text)
    replace_file(spark, f"{path}.partial", path)


def new_version_path(folder: str) -> str:
    """Return a unique, timestamped path in `folder` that sorts after all previous versions."""
    return f"{folder}/v{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def safe_overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer after checking that `path` contains only previous job output.

    Spark's overwrite mode deletes everything at the target path. To prevent data loss from a mistyped
    path, the target must either not exist or contain only part files and hidden metadata files.
    """
    fs, hadoop_path = resolve(rows.sparkSession, path)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    names = [status.getPath().getName() for status in statuses]
    if fs.isFile(hadoop_path) or not all(
        name.startswith(_JOB_OUTPUT_PREFIXES) for name in names
    ):
        raise FileExistsError(
            f"{path} holds something other than earlier output; choose another path"
        )
    return rows.write.mode("overwrite")


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` to `path` as Parquet, overwriting previous output, and read them back."""
    safe_overwrite_writer(rows, path).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
