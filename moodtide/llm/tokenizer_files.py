"""Locate and read tokenizer vocabulary files."""

import os
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import SparkSession

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def read_tokenizer_file(
    spark: SparkSession, path: str | None, default_name: str
) -> bytes:
    """Read a file from a local path or any URI that Spark supports. Executors do not need access to local files.

    If ``path`` is None, read ``default_name`` from the directory set in the ``TOKENIZER_DIR`` environment variable.
    """
    if path is None:
        if TOKENIZER_DIR_ENV_VAR not in os.environ:
            raise ValueError(
                f"Pass the path of {default_name}, or set {TOKENIZER_DIR_ENV_VAR} to its folder"
            )
        path = f"{os.environ[TOKENIZER_DIR_ENV_VAR].rstrip('/')}/{default_name}"
    if urlparse(path).scheme:
        return bytes(spark.read.format("binaryFile").load(path).first().content)
    return Path(path).read_bytes()
