"""File-based commit log for atomically publishing new versions of tables and models."""

import json

from pyspark.sql import SparkSession

from moodtide.sources import files

LOG_FOLDER = "_commits"


class CommitLog:
    """Stores each version as a small, atomically written JSON file. Concurrent writers are not supported.

    Versions are consecutive. A hint file points to a recent version, so finding the latest takes constant time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = f"{path.rstrip('/')}/{LOG_FOLDER}"

    def latest(self) -> int:
        """Return the latest committed version, or -1 if the log is empty."""
        version_hint = files.read_text(self._spark, f"{self._folder}/recent") or ""
        names = (
            [version_hint]
            if version_hint.isdigit()
            else files.list_names(self._spark, self._folder)
        )
        version = max((int(name) for name in names if name.isdigit()), default=-1)
        while self.has(version + 1):
            version += 1
        return version

    def has(self, version: int) -> bool:
        """Return whether ``version`` has been committed."""
        return files.exists(self._spark, self._file(version))

    def read(self, version: int | None = None) -> object:
        """Return the content of ``version`` (the latest by default), or ``None`` if it has not been committed."""
        content = files.read_text(
            self._spark, self._file(self.latest() if version is None else version)
        )
        return None if content is None else json.loads(content)

    def commit(self, version: int, content: object) -> None:
        """Commit a new version and update the version hint."""
        files.publish_text(self._spark, self._file(version), json.dumps(content))
        files.write_text(self._spark, f"{self._folder}/recent", str(version))

    def _file(self, version: int) -> str:
        return f"{self._folder}/{version:010d}"
