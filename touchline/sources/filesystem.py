"""Folder operations using the Hadoop FileSystem API, which supports any URI Spark can read."""

from __future__ import annotations

import uuid
from functools import partial

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system the session is configured to access."""

    def __init__(self, spark: SparkSession, uri: str):
        self._java = partial(JavaClass, gateway_client=spark._jvm._gateway_client)
        self._new_path = self._java("org.apache.hadoop.fs.Path")
        self._path = self._new_path(str(uri))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the absolute URI, escaped the same way as the file URIs in a Spark scan."""
        return (
            self._files.makeQualified(self._path)
            .toUri()
            .toString()
            .replace(":///", ":/")
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def has(self, relative_path: str) -> bool:
        return self._files.exists(self._new_path(self._path, relative_path))

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        # Concatenate the paths in the JVM so the number of Py4J calls does not grow with the listing.
        entries = self._files.listStatus(self._path)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        listing = self._java("scala.collection.immutable.ArraySeq").unsafeWrapArray(
            paths
        )
        names = (
            path.rpartition("/")[2] for path in listing.mkString("\n").splitlines()
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def touch(self, relative_path: str) -> None:
        self._files.create(self._new_path(self._path, relative_path)).close()

    def claim(self, owner: str) -> str:
        """Create this folder with an `owner` marker unless it exists, and return the actual owner.

        Only the first of several renames to the same path can claim it. This requires atomic
        folder renames, as on HDFS and local disks.
        """
        temp_path = self._new_path(self._path.getParent(), f"_{uuid.uuid4().hex}")
        self._files.create(self._new_path(temp_path, owner)).close()
        self._files.rename(temp_path, self._path)
        return self.names()[0]

    def remove(self) -> None:
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)
