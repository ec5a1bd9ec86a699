"""File operations used by tables, for any file system that Spark supports."""

from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Storage:
    """A wrapper around the Hadoop ``FileSystem`` for ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._gateway = spark.sparkContext._gateway
        self._path = self._hadoop.Path
        self._files = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def visible_names(self, folder: str) -> list[str]:
        """Return the non-hidden entry names in a directory, or an empty list if it does not exist."""
        children = self._files.globStatus(self._path(f"{folder}/[!_.]*")) or []
        return [child.getPath().getName() for child in children]

    def is_empty_file(self, path: str) -> bool:
        status = self._files.getFileStatus(self._path(path))
        return status.isFile() and status.getLen() == 0

    def read_text(self, path: str) -> str:
        with closing(self._files.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        """Write a small file atomically, so readers see either the old or the new content."""
        # Use the raw file system locally, as Hadoop's checksum file cannot be updated atomically with the data.
        fs = (
            self._files.getRawFileSystem()
            if self._files.getScheme() == "file"
            else self._files
        )
        temp_path = self._path(f"{path}.{uuid4().hex}")
        target = self._path(path)
        with closing(fs.create(temp_path)) as stream:
            stream.write(text.encode())
        if not fs.rename(temp_path, target):
            overwrite = self._gateway.new_array(self._hadoop.Options.Rename, 1)
            overwrite[0] = self._hadoop.Options.Rename.OVERWRITE
            self._hadoop.FileUtil.rename(fs, temp_path, target, overwrite)

    def make_folder(self, folder: str) -> None:
        self._files.mkdirs(self._path(folder))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory to ``target``, which must not already exist."""
        destination = self._path(target)
        self._files.mkdirs(destination.getParent())
        if not self._files.rename(self._path(source), destination):
            raise OSError(f"could not rename {source} to {target}")

    @contextmanager
    def folder_for_block(self, parent: str, prefix: str) -> Iterator[str]:
        """Create a uniquely named directory under ``parent`` and delete it when the context exits."""
        folder = self._fresh_folder(parent, prefix)
        try:
            yield folder
        finally:
            self._files.delete(self._path(folder), True)

    def folder_until_exit(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory under ``parent`` that is deleted when the application exits."""
        folder = self._fresh_folder(parent, prefix)
        self._files.deleteOnExit(self._path(folder))
        return folder

    @contextmanager
    def folder_until_done(self, parent: str, prefix: str) -> Iterator[str]:
        """Like ``folder_for_block``, but keep the directory for recovery if the block raises."""
        folder = self._fresh_folder(parent, prefix)
        yield folder
        self._files.delete(self._path(folder), True)

    def _fresh_folder(self, parent: str, prefix: str) -> str:
        folder = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        self.make_folder(folder)
        return folder
