"""File operations used by the sinks, for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import closing

from pyspark.errors import IllegalArgumentException
from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._streams = spark._jvm.org.apache.commons.io.IOUtils
        self._path = self._hadoop.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        fs = self._path(str(location)).getFileSystem(self._settings)
        self._is_local = fs.getUri().getScheme() == "file"
        # Use the raw local file system to avoid writing checksum files next to published documents.
        self._system = (
            self._hadoop.FileSystem.getLocal(self._settings).getRaw()
            if self._is_local
            else fs
        )

    def qualified(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._system.isDirectory(self._path(path))

    def size(self, path: str) -> int:
        return self._system.getFileStatus(self._path(path)).getLen()

    def names(self, directory: str) -> list[str]:
        """List the entry names in ``directory``, or return an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        ]

    def read_text(self, path: str) -> str:
        with closing(self._system.open(self._path(path))) as input_stream:
            return bytes(self._streams.toByteArray(input_stream)).decode()

    def write_text(self, path: str, text: str) -> None:
        with closing(self._system.create(self._path(path), False)) as output_stream:
            output_stream.write(text.encode())

    def splice(self, sources: Sequence[str], target: str) -> bool:
        """Concatenate files in one directory natively, which moves no data on HDFS. Return False if unsupported."""
        if not self._system.hasPathCapability(
            self._path(target), "fs.capability.paths.concat"
        ):
            return False
        self.write_text(target, "")
        try:
            self._system.concat(
                self._path(target),
                self._array(self._path, [self._path(path) for path in sources]),
            )
        except IllegalArgumentException:
            return False  # HDFS rejects concat inside an encryption zone
        return True

    def concatenate(self, sources: Sequence[str], target: str) -> None:
        """Concatenate files in one directory into ``target``, natively if possible or else with a buffered copy."""
        if not self.splice(sources, target):
            with closing(
                self._system.create(self._path(target), True)
            ) as output_stream:
                for source in sources:
                    with closing(self._system.open(self._path(source))) as input_stream:
                        self._streams.copyLarge(input_stream, output_stream)

    def move_into_place(self, source: str, target: str) -> None:
        """Atomically rename ``source`` to ``target``, so readers see either the old file or the new one."""
        if not self._is_local:
            rename_enum = self._hadoop.Options.Rename
            context = self._hadoop.FileContext.getFileContext(
                self._system.getUri(), self._settings
            )
            context.rename(
                self._path(source),
                self._path(target),
                self._array(rename_enum, [rename_enum.OVERWRITE]),
            )
        elif self.is_folder(target):
            raise IsADirectoryError(target)
        elif not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def remove_own(self, path: str) -> None:
        """Recursively delete a directory. Use only on directories the caller named and created during this run."""
        self._system.delete(self._path(path), True)

    def _array(self, java_class, items: Sequence):
        array = self._gateway.new_array(java_class, len(items))
        for index, item in enumerate(items):
            array[index] = item
        return array
