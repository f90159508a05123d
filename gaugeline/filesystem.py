"""Single-path helpers built on the Hadoop FileSystem API, so paths resolve exactly as they do in Spark."""

import uuid

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as Spark reports it: absolute, with a scheme and not percent-encoded."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the absolute, percent-encoded URI of a path, which resolves the same way on every node."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    fs, hadoop_path = _resolve(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def make_new_folder(spark: SparkSession, path: str) -> None:
    if exists(spark, path):
        raise FileExistsError(path)
    make_folder(spark, path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class UniqueFolder:
    """A folder with a unique random name. It cannot contain unrelated data, so it is safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.spark = spark
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"

    def publish_text(self, text: str, destination: str) -> None:
        """Write `text` to `destination` atomically by renaming a temporary file created in this folder."""
        fs, temp_path = _resolve(self.spark, f"{self.path}/draft")
        stream = fs.create(temp_path)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self._move(f"{self.path}/draft", destination)

    def publish(self, destination: str) -> None:
        """Move the whole folder to `destination`, which must not exist."""
        self._move(self.path, destination)

    def _move(self, source: str, destination: str) -> None:
        fs, source_path = _resolve(self.spark, source)
        _, target_path = _resolve(self.spark, destination)
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path) or not fs.rename(source_path, target_path):
            raise FileExistsError(destination)

    def discard(self, subfolder: str = "") -> None:
        """Recursively delete the folder or one of its subfolders."""
        if ".." in subfolder.split("/"):
            raise ValueError(f"{subfolder!r} is not inside the folder.")
        fs, hadoop_path = _resolve(self.spark, f"{self.path}/{subfolder}")
        fs.delete(hadoop_path, True)

    def discard_on_exit(self) -> None:
        """Mark the folder for deletion when the application exits. The folder must already exist."""
        fs, hadoop_path = _resolve(self.spark, self.path)
        fs.deleteOnExit(hadoop_path)
