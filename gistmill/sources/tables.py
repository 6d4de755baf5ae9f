"""Parquet tables written incrementally in numbered steps, such as the micro-batches of a stream.

Each step writes a new segment (a subfolder), which is committed only once Spark writes its ``_SUCCESS`` marker. Writes
are therefore atomic and idempotent: a failed write leaves the table unchanged, and a replayed step is skipped.

Whenever ``FAN_IN`` segments of one generation accumulate, they are compacted into one segment of the next generation,
hash-bucketed by the table's key. This keeps the number of active segments low as the table ages, and lets a batch read
only the buckets that contain its keys. Concurrent writers are not supported.
"""

import posixpath
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from gistmill.operators.skew import top_n_per_group
from gistmill.workspace import OwnFolders, exists, get_folder_size, glob, verbatim

STEP = "_step"
DELETED = "_deleted"

FAN_IN = 8
BUCKET_BYTES = 32 * 1024 * 1024


class Segment(NamedTuple):
    """A subfolder holding steps ``first`` through ``last``. Generation 0 is a single step and is not bucketed."""

    last: int
    generation: int
    first: int
    buckets: int
    folder: str


def write_table(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder, and return the stored table."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(verbatim(folder))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .select(*[lit(None).cast(field.dataType).alias(field.name) for field in schema])
        .limit(0)
    )


class AppendTable:
    """An append-only table whose first column is the lookup key.

    The writer deletes a superseded segment one compaction later, so that in-flight reads can finish, and only if it
    wrote that segment itself. Segments left over from earlier runs are listed by ``obsolete_folders``.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(f"{schema}, {STEP} bigint")
        self._own = OwnFolders(spark)

    def last_step(self) -> int:
        """Return the latest committed step number, or -1 for a new table."""
        return max((segment.last for segment in self.parts()), default=-1)

    def append(self, step: int, df: DataFrame) -> None:
        """Append ``df``, unless this step or a later one is already committed."""
        segments = self.parts()
        if segments and step <= segments[-1].last:
            return
        segments.append(self._write(df.withColumn(STEP, lit(step)), step, 0, step, 0))
        if _needs_compaction(segments):
            self._own.remove(self.obsolete_folders())
        while _needs_compaction(segments):
            segments[-FAN_IN:] = [self._rewrite(segments[-FAN_IN:])]

    def as_stored(self, step: int, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the schema that ``append`` writes, which avoids reading the rows back."""
        return self._typed(df.withColumn(STEP, lit(step)))

    def history_of(self, lookup_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the stored rows whose key occurs in ``lookup_df``, each with the number of the step that wrote it.

        If ``before`` is set, return only rows from earlier steps.
        """
        return self.buckets_of(lookup_df, before).join(
            self._keys(lookup_df), self.schema[0].name, "left_semi"
        )

    def buckets_of(self, lookup_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the bucket-pruned scan behind ``history_of``. Without the semi join, it may include other keys."""
        segments = [seg for seg in self.parts() if before is None or seg.first < before]
        keys_df = self._keys(lookup_df)
        folders = [seg.folder for seg in segments if not seg.buckets]
        if max_buckets := max((seg.buckets for seg in segments), default=0):
            bucket_ids = [
                row[0]
                for row in keys_df.select(self._bucket(max_buckets))
                .distinct()
                .collect()
            ]
            for seg in filter(lambda seg: seg.buckets, segments):
                suffixes = tuple(
                    {f"/bucket={bucket_id % seg.buckets}" for bucket_id in bucket_ids}
                )
                folders += [
                    folder
                    for folder in glob(self.spark, seg.folder, "bucket=*")
                    if folder.endswith(suffixes)
                ]
        df = self._scan(folders)
        return df if before is None else df.filter(col(STEP) < before)

    def read(self) -> DataFrame:
        return self._current(self.parts()).drop(STEP)

    def compact(self) -> None:
        """Compact the whole table into a single segment."""
        if len(segments := self.parts()) > 1:
            self._rewrite(segments)

    def parts(self) -> list[Segment]:
        """Return the active segments, oldest first."""
        segments = (
            Segment(*map(int, posixpath.basename(path).split("-")[1:-1]), path)
            for path in self._subfolders()
        )
        active = []
        for segment in sorted(segments, reverse=True):
            if (not active or segment.last < active[-1].first) and exists(
                self.spark, f"{segment.folder}/_SUCCESS"
            ):
                active.append(segment)
        return active[::-1]

    def obsolete_folders(self) -> list[str]:
        """Return the superseded and uncommitted segment folders, which can be deleted while no writer is running."""
        return sorted(
            set(self._subfolders()) - {segment.folder for segment in self.parts()}
        )

    def _subfolders(self) -> list[str]:
        return glob(self.spark, self.folder, "step-*")

    def _keys(self, df: DataFrame) -> DataFrame:
        key_field = self.schema[0]
        return df.select(col(key_field.name).cast(key_field.dataType)).distinct()

    def _bucket(self, n_buckets: int) -> Column:
        return pmod(xxhash64(self.schema[0].name), n_buckets)

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option(
            "recursiveFileLookup", "true"
        )
        return (
            reader.parquet(*map(verbatim, folders))
            if folders
            else create_empty_df(self.spark, self.schema)
        )

    def _current(self, segments: Sequence[Segment]) -> DataFrame:
        return self._scan([segment.folder for segment in segments])

    def _rewrite(self, segments: Sequence[Segment]) -> Segment:
        # Use a power of two, so that each bucket of a larger segment maps to one bucket of every smaller segment.
        n_buckets = (
            1
            << (
                sum(get_folder_size(self.spark, seg.folder) for seg in segments)
                // BUCKET_BYTES
            ).bit_length()
        )
        return self._write(
            self._current(segments),
            segments[-1].last,
            segments[0].generation + 1,
            segments[0].first,
            n_buckets,
        )

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.select(
            *[col(field.name).cast(field.dataType) for field in self.schema]
        )

    def _write(
        self,
        df: DataFrame,
        last_step: int,
        generation: int,
        first_step: int,
        n_buckets: int,
    ) -> Segment:
        typed_df = self._typed(df)
        writer = typed_df.write
        if n_buckets:
            writer = (
                typed_df.withColumn("bucket", self._bucket(n_buckets))
                .hint("rebalance", "bucket")
                .write
            )
            writer = writer.partitionBy("bucket")
        folder = self._own.new(
            f"{self.folder}/step-{last_step:012d}-{generation}-{first_step}-{n_buckets}"
        )
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(folder)
        return Segment(last_step, generation, first_step, n_buckets, folder)


class KeyedTable(AppendTable):
    """A merge-on-read table with one row per key that supports upserts and deletes.

    Each step writes only its changes. Reads return the latest row for each key, ordered by the ``version`` columns
    and then by step. Deletes are stored as versioned tombstones, so a late-arriving row with an older version does
    not restore a deleted key.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        version: Sequence[str] = (),
    ):
        super().__init__(spark, folder, f"{schema}, {DELETED} boolean")
        self.keys = list(keys)
        self.version = list(version)

    def merge(
        self, step: int, upserts: DataFrame, deletes: DataFrame | None = None
    ) -> None:
        """Atomically delete the keys in ``deletes``, then insert or replace the rows in ``upserts``."""
        changes_df = upserts.withColumn(DELETED, lit(False))
        if deletes is not None:
            tombstones_df = deletes.select(
                *self.keys, *self.version, lit(True).alias(DELETED)
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self.append(step, changes_df)

    def read(self) -> DataFrame:
        return super().read().filter(~col(DELETED)).drop(DELETED)

    def _current(self, segments: Sequence[Segment]) -> DataFrame:
        df = super()._current(segments)
        if len(segments) == 1 and segments[0].generation:
            return df
        latest_first = [*[desc(name) for name in (*self.version, STEP)], DELETED]
        return top_n_per_group(df, self.keys, latest_first, 1, "_age").drop("_age")


def _needs_compaction(segments: Sequence[Segment]) -> bool:
    return (
        len(segments) >= FAN_IN
        and segments[-FAN_IN].generation == segments[-1].generation
    )
