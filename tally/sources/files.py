"""File-system access for the jobs that manage their own folders."""

from __future__ import annotations

from pyspark.sql import SparkSession


class HadoopFiles:
    """Paths under one root on the session's Hadoop file system (local disk, HDFS or an
    object store): existence checks, listing, renames and small text files."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._root = self._Path(root)
        self.fs = self._root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def path(self, *parts: str):
        p = self._root
        for part in parts:
            p = self._Path(p, part)
        return p

    def exists(self, *parts: str) -> bool:
        return self.fs.exists(self.path(*parts))

    def mkdirs(self, *parts: str) -> None:
        self.fs.mkdirs(self.path(*parts))

    def rename(self, src, dst) -> bool:
        return self.fs.rename(src, dst)

    def remove(self) -> None:
        """Delete the root with all it holds; only for a folder that the caller made itself."""
        self.fs.delete(self._root, True)

    def write_text(self, text: str, *parts: str) -> None:
        out = self.fs.create(self.path(*parts), False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, *parts: str) -> str:
        jvm_stream = self.fs.open(self.path(*parts))
        try:
            return bytes(jvm_stream.readAllBytes()).decode("utf-8")
        finally:
            jvm_stream.close()

    def list_names(self, *parts: str) -> list[str]:
        p = self.path(*parts)
        if not self.fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in self.fs.listStatus(p))
