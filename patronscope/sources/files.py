"""Marker file and listing helpers using Hadoop's FileSystem, to support HDFS and object stores."""

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        jvm_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        jvm_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    file_system, jvm_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, jvm_path = _resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(jvm_path).isDirectory()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    file_system, jvm_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(jvm_path) or []
    ]


def remove(spark: SparkSession, path: str) -> None:
    file_system, jvm_path = _resolve_hadoop_path(spark, path)
    file_system.delete(jvm_path, True)


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Mark an existing file or directory for deletion when the application's JVM exits."""
    file_system, jvm_path = _resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(jvm_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    file_system, jvm_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(jvm_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    file_system, jvm_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(jvm_path):
        return None
    stream = file_system.open(jvm_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
