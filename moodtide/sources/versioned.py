"""A keyed, versioned Parquet table. Data is never modified in place, so an interrupted job cannot corrupt it."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import IntegralType, StructType

from moodtide.scaling.joins import SkewAwareLookupJoin
from moodtide.sources import files
from moodtide.sources.commits import CommitLog


class _Segment(NamedTuple):
    """A directory holding a delta of the last ``n_upserts`` upserts up to a version, or a full snapshot if that is 0."""

    version: int
    n_upserts: int

    @property
    def name(self) -> str:
        return f"{self.version:010d}-" + (
            f"changes-{self.n_upserts:010d}" if self.n_upserts else "full"
        )


class VersionedTable:
    """A merge-on-read table of numbered Parquet segments, each a full snapshot or a delta of upserted rows.

    Each version is committed atomically by a manifest listing its segments, so readers never see a partial write and
    no read or write has to traverse older versions. Writing an already committed version is a no-op, which makes
    micro-batch replays idempotent.

    An upsert writes only its own rows. To limit read amplification, every ``fan_in`` deltas of the same level are
    compacted into one of the next level, so a row is rewritten only a few times over the table's lifetime.
    Concurrent writers are not supported. Keys must be non-null, and only ``replace`` accepts duplicate keys.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str], fan_in: int = 8
    ):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)
        self.fan_in = fan_in
        self._log = CommitLog(spark, path)
        self._written: dict[_Segment, StructType] = {}

    def version(self) -> int:
        """Return the latest committed version (0-based), or -1 if there are no commits."""
        return self._log.latest()

    def has_version(self, version: int) -> bool:
        """Return whether the version has been committed."""
        return self._log.has(version)

    def columns(self) -> list[str]:
        """Return the column names, or an empty list if there are no commits."""
        segments = self._parts(None)
        return self._scans(segments[-1:])[0].columns if segments else []

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of the given version (default: latest)."""
        segments = self._parts(version)
        if not segments:
            raise FileNotFoundError(f"No committed table at {self.path}")
        segment_dfs = self._scans(segments)
        if segments[-1].n_upserts or len(segments) == 1:
            return self._newest(segment_dfs)
        *deltas, base_df = segment_dfs
        unchanged_df = SkewAwareLookupJoin(base_df, *self.key).join(
            self._keys(deltas), "left_anti"
        )
        return unchanged_df.unionByName(self._newest(deltas)).select(base_df.columns)

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Replace the table's contents with ``df``, which may be derived from the table itself."""
        version = self.version() + 1 if version is None else version
        if not self.has_version(version):
            self._log.commit(version, [self._write(df, _Segment(version, 0))])

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Upsert ``df``, replacing all existing rows with a matching key. Keys in ``df`` must be unique."""
        version = self.version() + 1 if version is None else version
        if self.has_version(version):
            return
        segments = [self._write(df, _Segment(version, 1)), *self._parts(version - 1)]
        while (
            len(segments) >= self.fan_in
            and segments[self.fan_in - 1].n_upserts == segments[0].n_upserts
        ):
            compacted_df = self._newest(self._scans(segments[: self.fan_in]))
            segments[: self.fan_in] = [
                self._write(
                    compacted_df, _Segment(version, segments[0].n_upserts * self.fan_in)
                )
            ]
        self._log.commit(version, segments)

    def upserted(self, version: int) -> DataFrame | None:
        """Return the rows upserted by a version, or ``None`` if it replaced the table."""
        segments = self._parts(version)
        return (
            self._scans([_Segment(version, 1)])[0]
            if segments and segments[0].n_upserts
            else None
        )

    def displaced(self, version: int) -> DataFrame:
        """Return the rows overwritten by this version's upsert (its pre-image).

        The min/max range of the upsert's integer keys is pushed down to the scan, so IDs that increase over time let
        Parquet skip older data. The remaining rows are filtered to the upserted keys before deduplication.
        """
        upserted_df = self.upserted(version)
        segments = self._parts(version - 1)
        if not segments:
            return upserted_df.limit(0)
        in_key_range = lit(True)
        for name in self.key:
            if isinstance(upserted_df.schema[name].dataType, IntegralType):
                in_key_range &= col(name).between(
                    *upserted_df.agg(F.min(name), F.max(name)).first()
                )
        keys_df, preimages = upserted_df.select(self.key), []
        deltas = [df.filter(in_key_range) for df in self._scans(segments)]
        base_df = None if segments[-1].n_upserts else deltas.pop()
        if deltas:
            matched_deltas = [df.join(keys_df, self.key, "left_semi") for df in deltas]
            preimages.append(self._newest(matched_deltas))
            keys_df = keys_df.join(self._keys(matched_deltas), self.key, "left_anti")
        if base_df is not None:
            preimages.append(
                SkewAwareLookupJoin(base_df, *self.key).join(keys_df, "left_semi")
            )
        return reduce(DataFrame.unionByName, preimages).select(upserted_df.columns)

    def superseded_folders(self, min_version: int | None = None) -> list[str]:
        """List directories not needed by ``min_version`` (default: latest) or later versions. Does not delete them."""
        active_segments = self._parts(min_version)
        if not active_segments:
            return []
        retained_names = {
            segment.name
            for segment in (*active_segments, _Segment(active_segments[0].version, 1))
        }
        candidates = [
            name
            for name in files.list_names(self.spark, self.path)
            if name[0].isdigit() and name not in retained_names
        ]
        return [
            f"{self.path}/{name}"
            for name in candidates
            if int(name.partition("-")[0]) <= active_segments[0].version
        ]

    def _keys(self, deltas: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, deltas).select(self.key)

    def _newest(self, deltas: list[DataFrame]) -> DataFrame:
        """Return the latest row per key. Keys are unique within each delta, so window partitions stay small."""
        if len(deltas) == 1:
            return deltas[0]
        combined_df = reduce(
            DataFrame.unionByName,
            (df.withColumn("_age", lit(age)) for age, df in enumerate(deltas)),
        )
        row_number = F.row_number().over(Window.partitionBy(self.key).orderBy("_age"))
        return (
            combined_df.withColumn("_place", row_number)
            .filter(col("_place") == 1)
            .drop("_age", "_place")
        )

    def _parts(self, version: int | None) -> list[_Segment]:
        """Return the minimal list of segments that make up a version, newest first."""
        return [_Segment(*entry) for entry in self._log.read(version) or ()]

    def _folder(self, segment: _Segment) -> str:
        return f"{self.path}/{segment.name}"

    def _scans(self, segments: list[_Segment]) -> list[DataFrame]:
        schema = (
            self._written.get(segments[0])
            or self.spark.read.parquet(self._folder(segments[0])).schema
        )
        return [
            self.spark.read.schema(schema).parquet(self._folder(segment))
            for segment in segments
        ]

    def _write(self, df: DataFrame, segment: _Segment) -> _Segment:
        df.write.parquet(self._folder(segment), mode="overwrite")
        self._written = {segment: df.schema}
        return segment
