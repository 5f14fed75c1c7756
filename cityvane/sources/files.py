"""File listing and small-file I/O on any file system configured in Spark. This module never deletes files."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def base_name(path: str) -> str:
    """Return the last segment of a path."""
    return path.rstrip("/").rpartition("/")[2]


class FileSystem:
    """Wrapper around the Hadoop FileSystem API. Paths are plain strings, with or without a URI scheme."""

    def __init__(self, spark: SparkSession) -> None:
        self._java = spark._jvm.java
        self._hadoop = spark._jvm.org.apache.hadoop
        self._parquet = spark._jvm.org.apache.parquet.hadoop
        self._path = self._hadoop.fs.Path
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def glob(self, pattern: str) -> list[str]:
        """List the files and directories matching ``pattern`` in sorted order."""
        fs, hadoop_path = self._locate(pattern)
        return sorted(
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def size(self, path: str) -> int:
        """Return the file size in bytes."""
        fs, hadoop_path = self._locate(path)
        return fs.getFileStatus(hadoop_path).getLen()

    def data_files(self, pattern: str) -> list[str]:
        """Recursively list the files at or under ``pattern``, skipping hidden directory entries as Spark does."""
        fs, hadoop_path = self._locate(pattern)
        paths = []
        pending = list(fs.globStatus(hadoop_path) or ())
        while pending:
            status = pending.pop()
            if status.isDirectory():
                children = fs.listStatus(status.getPath())
                pending += [
                    child
                    for child in children
                    if not child.getPath().getName().startswith(("_", "."))
                ]
            else:
                paths.append(status.getPath().toString())
        return sorted(paths)

    def head(self, path: str, length: int) -> bytes:
        """Read up to ``length`` raw bytes from the start of a file."""
        fs, hadoop_path = self._locate(path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readNBytes(length))

    def first_line(self, path: str, encoding: str = "UTF-8") -> str | None:
        """Return the first non-blank line of a plain or compressed file, or None if there is none."""
        fs, hadoop_path = self._locate(path)
        codec = self._hadoop.io.compress.CompressionCodecFactory(self._conf).getCodec(
            hadoop_path
        )
        stream = (
            codec.createInputStream(fs.open(hadoop_path))
            if codec
            else fs.open(hadoop_path)
        )
        with closing(
            self._java.io.BufferedReader(
                self._java.io.InputStreamReader(stream, encoding)
            )
        ) as reader:
            return next(
                (line for line in iter(reader.readLine, None) if line.strip()), None
            )

    def row_groups(self, path: str) -> int:
        """Return the number of row groups in a Parquet file, which caps its read parallelism."""
        parquet_reader = self._parquet.ParquetFileReader.open(
            self._conf, self._path(path)
        )
        with closing(parquet_reader) as reader:
            return reader.getRowGroups().size()

    def make_folder(self, path: str) -> None:
        """Create a directory if it does not exist."""
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def publish(self, path: str, text: str) -> None:
        """Atomically create a text file. Raises FileExistsError if it already exists."""
        parent_dir, _, name = path.rpartition("/")
        fs, temp_path = self._locate(f"{parent_dir}/.{name}.{uuid.uuid4().hex}")
        with closing(fs.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if fs.exists(self._path(path)) or not fs.rename(temp_path, self._path(path)):
            raise FileExistsError(path)
