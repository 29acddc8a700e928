"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from pathlib import Path

from pyspark.sql import SparkSession

from voxtally.errors import MissingInputError, VoxtallyError


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def require_path(spark: SparkSession, path: str) -> None:
    """Raise ``MissingInputError`` unless the file or directory exists."""
    if not exists(spark, path):
        raise MissingInputError(f"Input not found: {path}")


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise ``VoxtallyError`` to prevent overwriting a file or a non-empty directory that is not Spark output."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return
    _, spark_output_glob = _get_filesystem_and_path(
        spark, f"{path}/{{_SUCCESS,_temporary,part-*}}"
    )
    if not file_system.globStatus(spark_output_glob) and file_system.listStatus(
        hadoop_path
    ):
        raise VoxtallyError(
            f"{path} is not a table written by Spark, so it will not be replaced"
        )


def local_path(spark: SparkSession, path: str) -> str | None:
    """Return the local OS path, or None if the path is on a remote file system."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString().rstrip("/")


def is_within(spark: SparkSession, path: str, directory: str) -> bool:
    """Return whether ``path`` is ``directory`` or one of its descendants."""
    return f"{qualified_path(spark, path)}/".startswith(
        f"{qualified_path(spark, directory)}/"
    )


def list_folders(spark: SparkSession, directory: str) -> list[str]:
    """Return subdirectory names, or an empty list if the directory does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName()
        for status in file_system.listStatus(hadoop_path)
        if status.isDirectory()
    ]


def read_bytes(spark: SparkSession, path: str) -> bytes | None:
    """Return the contents of a file, or None if it does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    if local_file := local_path(spark, path):
        return Path(local_file).read_bytes()
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, creating parent directories as needed."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


class OwnedFolder:
    """A directory created by this instance, which only this instance may delete."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._file_system, self._location = _get_filesystem_and_path(spark, path)
        if self._file_system.exists(self._location):
            raise FileExistsError(path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._file_system.delete(self._location, True)
