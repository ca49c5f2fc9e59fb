"""Directory listing and small-file utilities built on the Hadoop FileSystem that Spark uses for each path."""

import hashlib
import uuid

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a directory."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isDirectory(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.createNewFile(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small file, or ``None`` if it does not exist."""
    fs, hadoop_path = _resolve(spark, path, checksums=False)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write or overwrite a small file. Not atomic: a concurrent reader may see an empty file."""
    fs, hadoop_path = _resolve(spark, path, checksums=False)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small file by writing to a temporary path and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    write_text(spark, temp_path, text)
    fs, hadoop_path = _resolve(spark, path, checksums=False)
    if fs.exists(hadoop_path) or not fs.rename(
        _resolve(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"Could not create {path}; is another job writing there?")


def split_bytes(spark: SparkSession) -> int:
    """Return the maximum input split size in bytes (``spark.sql.files.maxPartitionBytes``)."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI without a trailing slash, so that equivalent paths compare equal."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the names, sizes and modification times of the data files under a path, without reading their contents."""
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    summary = listing.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    return hashlib.sha256(repr(tuple(summary)).encode()).hexdigest()


def listing_digest(spark: SparkSession, path: str) -> str:
    """Hash file metadata like ``fingerprint``, but non-recursively, using one directory listing and no Spark job."""
    fs, hadoop_path = _resolve(spark, path)
    entries = sorted(
        (name, status.getLen(), status.getModificationTime())
        for status in fs.listStatus(hadoop_path)
        if not (name := status.getPath().getName()).startswith(("_", "."))
    )
    return hashlib.sha256(repr(entries).encode()).hexdigest()


def _resolve(spark: SparkSession, path: str, checksums: bool = True):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path.

    The local file system stores checksums in a sidecar file, which an interrupted write can leave out of sync with
    the data file. Pass ``checksums=False`` to bypass it.
    """
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if not checksums and fs.getUri().getScheme() == "file":
        fs = fs.getRawFileSystem()
    return fs, hadoop_path
