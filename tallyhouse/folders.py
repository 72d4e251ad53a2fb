"""Small-file I/O and directory listing on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import get_java_class
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class Folder:
    """A directory identified by a path or URI. It does not need to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_type(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        if not self._fs.exists(self._path):
            return []
        names = (entry.getPath().getName() for entry in self._fs.listStatus(self._path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def files(self) -> DataFrame:
        """List files recursively, including hidden ones, as unescaped URIs in a ``path`` column.

        Like Spark's own file listing, this stays in the JVM. Hadoop's ``listFiles`` is avoided
        because it also fetches each file's owner, which spawns one process per file on a local
        or mounted disk.
        """
        jvm = self._spark._jvm
        hadoop = self._spark._jvm.org.apache.hadoop
        is_file, is_dir = map(self._status_test, ("isFile", "isDirectory"))
        statuses = jvm.java.util.ArrayList()
        pending = [self._path]
        while pending:
            entries = self._array_of(jvm.Object, self._fs.listStatus(pending.pop()))
            files = jvm.java.util.ArrayList(jvm.java.util.Arrays.asList(entries))
            non_files = files.clone()
            files.removeIf(is_dir)
            non_files.removeIf(is_file)
            statuses.addAll(files)
            pending += [
                entry.getPath() for entry in non_files.toArray() if entry.isDirectory()
            ]
        paths = hadoop.fs.FileUtil.stat2Paths(
            self._array_of(hadoop.fs.FileStatus, statuses.toArray())
        )
        uris = jvm.org.apache.commons.lang3.ArrayUtils.toStringArray(
            self._array_of(jvm.Object, paths)
        )
        dataset = self._spark._jsparkSession.createDataset(
            jvm.java.util.Arrays.asList(self._array_of(jvm.Object, uris)),
            jvm.org.apache.spark.sql.Encoders.STRING(),
        )
        return DataFrame(dataset.toDF(), self._spark).toDF("path")

    def relative(self, uri: Column) -> Column:
        """Convert an unescaped URI under this directory to a relative path."""
        base_path = self._fs.makeQualified(self._path).toUri().getPath().rstrip("/")
        return F.substr(
            F.regexp_replace(uri, r"\A[^/]*(//[^/]*)?", ""), F.lit(len(base_path) + 2)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files in the directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small UTF-8 file."""
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        temp_path = self._child(f"_{uuid.uuid4().hex}")
        final_path = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._fs.exists(final_path) or not self._fs.rename(temp_path, final_path):
            raise FileExistsError(final_path.toString())

    def move_to(self, path: str) -> None:
        """Move the directory to ``path``, which must not already exist."""
        destination = self._path_type(path)
        self._fs.mkdirs(destination.getParent())
        if self._fs.exists(destination) or not self._fs.rename(self._path, destination):
            raise OSError(f"cannot move {self._path.toString()} to {path}")

    def temporary_subfolder(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        path = self._child(f"{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(path)
        self._fs.deleteOnExit(path)
        return self._fs.makeQualified(path).toString()

    @contextmanager
    def passing_subfolder(self, prefix: str) -> Iterator[str]:
        """Yield a uniquely named subdirectory that is deleted when the context exits."""
        path = self.temporary_subfolder(prefix)
        try:
            yield path
        finally:
            self._fs.delete(self._path_type(path), True)

    def _status_test(self, method: str):
        """Wrap a ``FileStatus`` method as a Java predicate to avoid a Py4J call per entry."""
        java = self._spark._jvm.java
        invoke = self._spark._jvm.java.lang.invoke
        status_class = get_java_class(self._spark._jvm.org.apache.hadoop.fs.FileStatus)
        signature = invoke.MethodType.methodType(java.lang.Boolean.TYPE)
        handle = invoke.MethodHandles.publicLookup().findVirtual(
            status_class, method, signature
        )
        predicate_class = get_java_class(java.util.function.Predicate)
        return invoke.MethodHandleProxies.asInterfaceInstance(predicate_class, handle)

    def _array_of(self, element_type, array):
        """Copy a Java array as ``element_type[]``, since Py4J requires an exact array type."""
        typed_array = self._spark.sparkContext._gateway.new_array(
            element_type, len(array)
        )
        self._spark._jvm.System.arraycopy(array, 0, typed_array, 0, len(array))
        return typed_array

    def _child(self, name: str):
        return self._path_type(self._path, name)
