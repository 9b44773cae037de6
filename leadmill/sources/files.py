"""Small files on any Hadoop file system, for marks that several jobs share."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

LINKING = ("hdfs", "viewfs")  # file systems that join files without copying them


class SharedFolder:
    """Files directly under one folder, each of one line and written once."""

    def __init__(self, spark: SparkSession, path: str):
        self.jvm = spark.sparkContext._jvm
        self.path = path.rstrip("/")
        self.fs = self._path().getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, name: str | None = None):
        return self.jvm.org.apache.hadoop.fs.Path(self.path if name is None else f"{self.path}/{name}")

    def names(self) -> list[str]:
        """Names of the finished files, sorted."""
        if not self.fs.exists(self._path()):
            return []
        return sorted(n for n in (f.getPath().getName() for f in self.fs.listStatus(self._path())) if n[0] not in "._")

    def data_files(self) -> dict[str, str]:
        """Full path of each data file by its name."""
        return {f.getPath().getName(): f.getPath().toString() for f in self.fs.listStatus(self._path())
                if f.getPath().getName()[0] not in "._"}

    def line(self, name: str) -> str:
        reader = self.jvm.java.io.BufferedReader(self.jvm.java.io.InputStreamReader(self.fs.open(self._path(name)), "UTF-8"))
        try:
            return reader.readLine() or ""
        finally:
            reader.close()

    def publish(self, name: str, line: str = "") -> bool:
        """Create a file with its content at once; False if another job has already created it.

        The content is written under a hidden name first. Renaming refuses to replace a file on
        distributed file systems; a local one replaces it silently, so there a hard link is set instead.
        """
        hidden = self._path(f".{uuid.uuid4().hex}")
        out = self.fs.create(hidden, False)
        out.write(bytearray(line.encode()))
        out.close()
        if self.fs.getUri().getScheme() != "file":
            done = self.fs.rename(hidden, self._path(name))
        else:
            def local(path):
                return self.jvm.java.io.File(path.toUri().getPath()).toPath()
            try:
                self.jvm.java.nio.file.Files.createLink(local(self._path(name)), local(hidden))
                done = True
            except Py4JJavaError as error:
                if "FileAlreadyExists" not in error.java_exception.getClass().getName():
                    raise
                done = False
        if self.fs.exists(hidden):
            self.fs.delete(hidden, False)
        return done

    def set_times(self, names: list[str]) -> None:
        """Make ``names``, in this order, the newest files of the folder."""
        latest = max((f.getModificationTime() for f in self.fs.listStatus(self._path())), default=0)
        for later, name in enumerate(names, 1):
            self.fs.setTimes(self._path(name), latest + later, -1)

    def remove(self, name: str) -> None:
        """Delete a file that the caller's own job has written."""
        self.fs.delete(self._path(name), False)

    def join(self, names: list[str], target: str, line: str) -> None:
        """Join files of this folder, which the caller's own job has written, to one: ``line``, then their bytes.

        A distributed file system links the blocks without reading them. Where it has no such
        operation, as local folders and object stores, the bytes are copied through a small buffer.
        """
        parts = [p for p in map(self._path, names) if self.fs.getFileStatus(p).getLen() > 0]
        out = self.fs.create(self._path(target), True)
        try:
            out.write(bytearray(f"{line}\n".encode()))
            if self.fs.getUri().getScheme() not in LINKING:
                for part in parts:
                    data = self.fs.open(part)
                    try:
                        self.jvm.org.apache.hadoop.io.IOUtils.copyBytes(data, out, 1 << 20, False)
                    finally:
                        data.close()
        finally:
            out.close()
        if self.fs.getUri().getScheme() in LINKING and parts:
            array = self.jvm.java.lang.reflect.Array.newInstance(parts[0].getClass(), len(parts))
            for i, part in enumerate(parts):
                array[i] = part
            self.fs.concat(self._path(target), array)
        for name in names:
            self.remove(name)
