"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import re
from contextlib import closing

from pyspark.sql import SparkSession


def children(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in a folder, or return an empty list if it does not exist."""
    fs, path = _get_filesystem_and_path(spark, folder)
    entries = fs.listStatus(path) if fs.exists(path) else ()
    return [entry.getPath().getName() for entry in entries]


def list_data_files(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in a folder, excluding hidden ones that Spark readers ignore."""
    return [name for name in children(spark, folder) if not name.startswith(("_", "."))]


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether the file or folder exists."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.exists(path)


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, path = _get_filesystem_and_path(spark, folder)
    return fs.getContentSummary(path).getLength()


def to_stream_path(spark: SparkSession, location: str) -> str:
    """Return a path that a file stream source accepts, converting a single file to a glob."""
    fs, path = _get_filesystem_and_path(spark, location)
    if not fs.isFile(path):
        return location
    folder, separator, name = _escape_glob(location).rpartition("/")
    return f"{folder}{separator}{{{name}}}"


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file, or return an empty string if it does not exist."""
    fs, path = _get_filesystem_and_path(spark, location)
    if not fs.exists(path):
        return ""
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Create or overwrite a small file with ``content``."""
    fs, path = _get_filesystem_and_path(spark, location)
    with closing(fs.create(path)) as stream:
        stream.write(content)


def copy_file_content(spark: SparkSession, source: str, target: str) -> None:
    """Copy the content of ``source`` to ``target``, overwriting any existing file."""
    (source_fs, source_path), (target_fs, target_path) = _get_filesystem_and_path(
        spark, source
    ), _get_filesystem_and_path(spark, target)
    with closing(source_fs.open(source_path)) as input_stream, closing(
        target_fs.create(target_path)
    ) as output_stream:
        input_stream.transferTo(output_stream)


def rename(
    spark: SparkSession, location: str, name: str, folder: str | None = None
) -> None:
    """Rename a file that the caller created in this run, optionally moving it to ``folder``."""
    fs, path = _get_filesystem_and_path(spark, location)
    if not fs.rename(
        path, _get_filesystem_and_path(spark, f"{folder or path.getParent()}/{name}")[1]
    ):
        raise OSError(f"could not rename {location} to {name}")


def remove(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder that the caller created in this run."""
    fs, path = _get_filesystem_and_path(spark, folder)
    fs.delete(path, True)


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _escape_glob(location: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)
