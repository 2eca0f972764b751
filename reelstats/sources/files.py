"""Small-file helpers on the Hadoop file-system API.

Used for manifests and cursor records: a few bytes each, written once under a
temporary name and renamed into place, so they work on any shared file system
Spark is configured for.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


class SharedFolder:
    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._Path = self._jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.fs = self._Path(self.folder).getFileSystem(conf)

    def path(self, name: str):
        return self._Path(f"{self.folder}/{name}")

    def exists(self, name: str) -> bool:
        return bool(self.fs.exists(self.path(name)))

    def names(self) -> list[str]:
        root = self._Path(self.folder)
        if not self.fs.exists(root):
            return []
        return sorted(st.getPath().getName() for st in self.fs.listStatus(root))

    def size(self, path: str) -> int:
        """Bytes below a path on the same file system."""
        return self.fs.getContentSummary(self._Path(path)).getLength()

    def make(self, name: str) -> str:
        """Path of a folder in this one, created if there is none yet."""
        self.fs.mkdirs(self.path(name))
        return f"{self.folder}/{name}"

    def move_into(self, source: str, name: str) -> bool:
        """Rename folder ``source`` (same file system) to ``name`` in this folder."""
        self.fs.mkdirs(self._Path(self.folder))
        return bool(self.fs.rename(self._Path(source), self.path(name)))

    def read_json(self, name: str):
        stream = self.fs.open(self.path(name))
        try:
            reader = self._jvm.java.io.BufferedReader(
                self._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
        finally:
            stream.close()
        return json.loads("\n".join(lines))

    def write_json(self, name: str, body) -> bool:
        """Create ``name`` atomically; False when it already exists."""
        final = self.path(name)
        if self.fs.exists(final):
            return False
        staging = self.path(f"_{name}.{uuid.uuid4().hex}.tmp")
        out = self.fs.create(staging, False)
        try:
            out.write(bytearray(json.dumps(body, sort_keys=True).encode("utf-8")))
        finally:
            out.close()
        return bool(self.fs.rename(staging, final))


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names a single file on its file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())
