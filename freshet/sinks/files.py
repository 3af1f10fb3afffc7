"""File system operations that Spark has no API for, on any Hadoop-compatible file system."""

from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import SparkSession

# Arrow equivalents of the URI schemes that differ between Spark and Arrow.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class Folder:
    """A folder on shared storage. Names passed to the methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(path)
        self._files = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self.uri: str = self._files.makeQualified(hadoop_path).toString()

    def path(self, name: str) -> str:
        return f"{self.uri}/{name}"

    def names_in(self, name: str) -> list[str]:
        """List the entry names in a subfolder, or return an empty list if it doesn't exist."""
        if not self.exists(name):
            return []
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._at(name))
        ]

    def exists(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def make(self, name: str) -> None:
        self._files.mkdirs(self._at(name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return getattr(self._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        stream = self._files.create(self._at(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> bool:
        return self._files.rename(self._at(name), self._at(new_name))

    def _at(self, name: str):
        return self._path_class(self.path(name))


class ScratchFolder(Folder):
    """A folder that allocates unique subfolder names and cleans up only the subfolders it allocated."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._handed_out: list[str] = []

    def new_name(self) -> str:
        self._handed_out.append(uuid4().hex)
        return self._handed_out[-1]

    def discard(self) -> None:
        while self._handed_out:
            self._files.delete(self._at(self._handed_out.pop()), True)


def to_arrow_uri(folder: Folder) -> str:
    """Return the URI that tasks use to access ``folder`` through Arrow."""
    scheme, _, rest = folder.uri.partition(":")
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
