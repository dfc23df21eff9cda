"""A Parquet table that supports upserts by key, at a cost proportional to the changed data."""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterable, Sequence
from dataclasses import asdict, dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlemill.frames import create_literal_df
from candlemill.operators.versions import latest, latest_within_partitions, thinned
from candlemill.schemas import FLAG, LONG, schema
from candlemill.sources.files import HadoopFileSystem

SEGMENT = "segment"
LOAD = "_load"
DELETED = "_deleted"
METADATA_SCHEMA = schema(**{LOAD: LONG, DELETED: FLAG})
ROWS_PER_BUCKET = 1_000_000
# Compaction threshold: a segment with more folders than this has its newest ones merged.
FOLDERS_PER_SEGMENT = 8
# Series are hashed into at most this many slots to limit the size of the date range broadcast.
SERIES_SLOTS = 1 << 20

# Maps each segment ID to its folders, oldest first.
SegmentFolders = dict[int, list[str]]


@dataclass(frozen=True)
class SegmentLayout:
    """Partitions a table into segments by the month of one key column and the hash of another.

    A daily load then touches only one month, and a ticker's restated history only one bucket.
    """

    month_of: str | None = None
    hash_of: str | None = None
    buckets: int = 1

    def segment(self) -> Column:
        """Return the segment ID expression: the bucket number followed by the month as YYYYMM."""
        key_hash = F.xxhash64(self.hash_of) if self.buckets > 1 else F.lit(0)
        month = (
            F.year(self.month_of) * 100 + F.month(self.month_of) if self.month_of else 0
        )
        return (
            F.pmod(key_hash, F.lit(self.buckets)).cast("long") * ROWS_PER_BUCKET + month
        )


@dataclass(frozen=True)
class SegmentedRows:
    """Rows with precomputed segment IDs, reusable as ``near`` in tables with the same layout."""

    rows: DataFrame
    segments: list[int]


SegmentScope = DataFrame | SegmentedRows


class KeyedTable:
    """A merge-on-read table with one row per key. Each load appends only the changed rows.

    A load writes to a new folder and then commits a numbered index listing the folders of every
    segment. Nothing is modified in place, so an interrupted load leaves the previous snapshot
    readable. Concurrent writers are not supported.

    With ``remove_superseded``, folders that this instance wrote and later compacted are deleted
    at the start of its next load. Folders from earlier runs are only listed, never deleted.

    ``series`` names a key column whose values each have few enough keys for one task, such as the
    ticker in daily data. Rows are then shuffled by that column alone and clustered by it on disk.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        layout: SegmentLayout,
        remove_superseded: bool = False,
        series: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.layout = layout
        self.series = series
        self._files = HadoopFileSystem(spark, path)
        self._remove_superseded = remove_superseded
        self._own_folders: set[str] = set()

    def is_new(self) -> bool:
        """Return True if no load has committed any rows yet."""
        return not self._index()[0]

    def locate(self, scope: SegmentScope) -> SegmentedRows:
        """Compute the segment IDs of ``scope`` once, for reuse across multiple reads."""
        return (
            scope
            if isinstance(scope, SegmentedRows)
            else SegmentedRows(scope, self._extent(scope)[0])
        )

    def read(self, near: SegmentScope | None = None) -> DataFrame:
        """Read the latest committed snapshot, optionally pruned to the segments of ``near``."""
        return self._current(self._folders_near(near))

    def read_by_series(self, near: SegmentScope | None = None) -> DataFrame:
        """Like :meth:`read`, with one shuffle that joins and windows on ``series`` can reuse.

        Within the segments of ``near``, each of its series is read over that series' date range
        in ``near``. Nearly all other rows are filtered out before the shuffle.
        """
        latest_df = self._newest(self._versions_near(near), [LOAD])
        return latest_df.filter(~F.col(DELETED)).select(self.schema.names)

    def upsert(
        self, df: DataFrame, version: Sequence[str], stats_df: DataFrame | None = None
    ) -> None:
        """Insert new keys and update existing rows where the incoming ``version`` is greater.

        The highest version is always kept, so loads can arrive out of order and a replayed load
        writes nothing. Only keys and versions are read, and only for the date range of ``df``.

        For a table keyed by ``series`` and date, ``stats_df`` avoids three planning passes over
        ``df``. It must summarize all of ``df`` in groups that each fall within one series and
        month, with the series column, ``row_count``, ``first_date`` and ``last_date``.
        """
        candidates = df.select(self.schema.names)
        near = df
        if stats_df is not None:
            date_bounds = F.explode(F.array("first_date", "last_date"))
            near = stats_df.select(self.series, date_bounds.alias(self.layout.month_of))
        if self.series:
            candidates = thinned(
                candidates, self.series, self.keys, version, counts=stats_df
            )
        candidates = candidates.withColumn("_stored", F.lit(False))
        if folders := self._index()[1]:
            segments, in_range = self._extent(near)
            stored = self._scan(
                chain(*(folders.get(segment, []) for segment in segments))
            )
            stored = self._in_spans(
                stored, near.filter(self.layout.segment().isin(list(folders)))
            )
            stored_versions = stored.filter(in_range).select(
                *dict.fromkeys([*self.keys, *version])
            )
            stored_versions = stored_versions.withColumn("_stored", F.lit(True))
            candidates = candidates.unionByName(
                stored_versions, allowMissingColumns=True
            )
            version = [*version, "_stored"]
        changes = self._newest(candidates, version).filter(~F.col("_stored"))
        self._append(changes.withColumn(DELETED, F.lit(False)))

    def replace(self, stale_keys: DataFrame, df: DataFrame) -> None:
        """Delete the stored rows that match ``stale_keys``, then insert ``df``.

        ``stale_keys`` must contain only key columns, including the layout columns, and must cover
        the keys of ``df``. Unchanged rows are not rewritten.
        """

        def pack_rows(source_df: DataFrame, name: str) -> DataFrame:
            return source_df.to(self.schema).select(
                *self.keys, F.struct("*").alias(name)
            )

        stored = self.read(near=stale_keys).join(
            stale_keys, stale_keys.columns, "left_semi"
        )
        new_values = (F.col("_new")[name].alias(name) for name in self._value_columns())
        self._append(
            pack_rows(stored, "_old")
            .join(pack_rows(df, "_new"), self.keys, "full")
            .filter(~F.equal_null("_old", "_new"))
            .select(*self.keys, *new_values, F.isnull("_new").alias(DELETED))
        )

    def revise(self, df: DataFrame, keep_condition: Column, near: SegmentScope) -> None:
        """Upsert the rows of ``df`` that satisfy ``keep_condition`` and delete the others by key.

        Requires a table keyed by ``series`` and date. Each row of ``df`` must fall within the
        segments of ``near`` and within its series' date range in ``near``.

        Input that is partitioned by series is computed once and never shuffled: each series is
        joined with the hashes of its stored rows so that unchanged rows are not rewritten.
        """
        (date_col,) = (name for name in self.keys if name != self.series)
        value_cols = self._value_columns()
        # xxhash64 skips nulls, so hash each column's null flag as well.
        row_hash = F.when(
            ~F.col(DELETED), F.xxhash64(*value_cols, *map(F.isnull, value_cols))
        )
        versions = self._versions_near(near)
        versions = versions.select(*self.keys, LOAD, row_hash.alias("_fingerprint"))
        hashes = F.map_from_entries(F.collect_list(F.struct(date_col, "_fingerprint")))
        stored = (
            self._newest(versions, [LOAD])
            .groupBy(self.series)
            .agg(hashes.alias("_stored"))
        )
        columns = (F.col(field.name).cast(field.dataType) for field in self.schema)
        self._append(
            df.select(*columns, (~keep_condition.eqNullSafe(True)).alias(DELETED))
            .join(stored.hint("shuffle_hash"), self.series, "left")
            .filter(~F.equal_null(F.try_element_at("_stored", date_col), row_hash))
        )

    def unused_folders(self) -> list[str]:
        """List segment folders of compacted or uncommitted loads, which a retention job may delete.

        Call this only between loads, since a running load's folders are also unreferenced. Only
        the latest file under ``index`` needs to be retained.
        """
        loads_dir = f"{self.path}/loads"
        active = set(chain(*self._index()[1].values()))
        written = (
            self._segments_of(load_id).values()
            for load_id in self._files.names(loads_dir)
        )
        return [
            f"{loads_dir}/{folder}"
            for folder in chain(*written)
            if folder not in active
        ]

    def _value_columns(self) -> list[str]:
        return [name for name in self.schema.names if name not in self.keys]

    def _extent(self, df: DataFrame) -> tuple[list[int], Column]:
        """Return the segment IDs of ``df`` (at most buckets x months) and its date range filter."""
        if not self.layout.month_of and self.layout.buckets == 1:
            # The table has a single segment, so there is no need to scan the input.
            return [0], F.lit(True)
        date_col = F.col(self.layout.month_of) if self.layout.month_of else F.lit(0)
        stats_df = df.select(
            F.collect_set(self.layout.segment()), F.min(date_col), F.max(date_col)
        )
        segments, min_date, max_date = stats_df.first()
        return segments, date_col.between(min_date, max_date)

    def _folders_near(self, near: SegmentScope | None) -> list[list[str]]:
        folders = self._index()[1]
        segments = (
            folders if near is None or not folders else self.locate(near).segments
        )
        return [folders[segment] for segment in segments if segment in folders]

    def _versions_near(self, near: SegmentScope | None) -> DataFrame:
        stored = self._scan(chain(*self._folders_near(near)))
        scope_df = near.rows if isinstance(near, SegmentedRows) else near
        return stored if scope_df is None else self._in_spans(stored, scope_df)

    def _in_spans(self, stored: DataFrame, scope_df: DataFrame) -> DataFrame:
        """Filter ``stored`` to each series' date range in ``scope_df``, without shuffling it.

        Otherwise, one series with a long date range would force a shuffle of every other series'
        history. Series in the same hash slot share a range that covers them all. All versions of
        a key are kept or dropped together.
        """
        if not (self.series and self.layout.month_of):
            return stored
        slot = F.pmod(F.hash(self.series), F.lit(SERIES_SLOTS))
        day = F.col(self.layout.month_of)
        date_bounds = F.min(day).alias("_first"), F.max(day).alias("_last")
        date_ranges = scope_df.groupBy(slot.alias("_slot")).agg(*date_bounds)
        in_range = (slot == F.col("_slot")) & day.between(
            F.col("_first"), F.col("_last")
        )
        return stored.join(F.broadcast(date_ranges), in_range, "left_semi")

    def _newest(self, df: DataFrame, version: Sequence[str]) -> DataFrame:
        if self.series:
            return latest_within_partitions(
                df.repartition(self.series), self.keys, version
            )
        return latest(df, self.keys, version)

    def _index(self) -> tuple[int, SegmentFolders]:
        """Return the latest committed load number and the active folders of each segment."""
        names = self._files.names(f"{self.path}/index")
        latest_file = max(
            (name for name in names if name.endswith(".json")), default=None
        )
        if latest_file is None:
            return 0, {}
        index = json.loads(self._files.read_text(f"{self.path}/index/{latest_file}"))
        if SegmentLayout(**index["layout"]) != self.layout:
            raise ValueError(
                f"{self.path} was written with the layout {index['layout']}"
            )
        folders = {
            int(segment): paths.split() for segment, paths in index["segments"].items()
        }
        return int(latest_file.removesuffix(".json")), folders

    def _publish(self, load_number: int, folders: SegmentFolders) -> None:
        segments = {
            segment: " ".join(paths) for segment, paths in folders.items() if paths
        }
        self._files.publish_text(
            f"{self.path}/index/{load_number:012d}.json",
            json.dumps({"layout": asdict(self.layout), "segments": segments}),
            draft=f"{self.path}/index/{uuid.uuid4().hex}.draft",
        )

    def _segments_of(self, load_id: str) -> dict[int, str]:
        names = self._files.names(f"{self.path}/loads/{load_id}")
        folders = (name for name in names if name.startswith(f"{SEGMENT}="))
        return {int(name.partition("=")[2]): f"{load_id}/{name}" for name in folders}

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        read_schema = StructType([*self.schema, *METADATA_SCHEMA])
        paths = [f"{self.path}/loads/{folder}" for folder in folders]
        if not paths:
            return create_literal_df(self.spark, [], read_schema)
        return (
            self.spark.read.schema(read_schema)
            .parquet(*paths)
            .fillna({LOAD: 0, DELETED: False})
        )

    def _current(self, segments: Collection[list[str]]) -> DataFrame:
        """Read the current rows of the given segments. Single-folder segments need no shuffle."""
        df = self._scan(folders[0] for folders in segments if len(folders) == 1)
        if to_merge := [folders for folders in segments if len(folders) > 1]:
            df = df.unionByName(self._newest(self._scan(chain(*to_merge)), [LOAD]))
        return df.filter(~F.col(DELETED)).select(self.schema.names)

    def _write(self, df: DataFrame) -> dict[int, str]:
        """Write rows to a new folder per segment, invisible to readers until committed."""
        columns = [
            *self.schema.names,
            *METADATA_SCHEMA.names,
            self.layout.segment().alias(SEGMENT),
        ]
        df, load_id = df.select(columns), uuid.uuid4().hex
        if self.layout.buckets > 1:
            # Rebalance so that each task does not write a small file for every bucket.
            df = df.hint("rebalance", SEGMENT)
        df.write.partitionBy(SEGMENT).parquet(
            f"{self.path}/loads/{load_id}", compression="zstd"
        )
        written = self._segments_of(load_id)
        self._own_folders.update(written.values())
        return written

    def _append(self, changes: DataFrame) -> None:
        load_number, folders = self._index()
        if self._remove_superseded:
            for folder in self._own_folders.difference(*folders.values()):
                self._files.remove_own_folder(f"{self.path}/loads/{folder}")
                self._own_folders.remove(folder)
        if written := self._write(
            changes.withColumn(LOAD, F.lit(load_number + 1).cast("long"))
        ):
            folders |= {
                key: [*folders.get(key, []), folder] for key, folder in written.items()
            }
            self._publish(load_number + 1, self._compacted(folders))

    def _compacted(self, folders: SegmentFolders) -> SegmentFolders:
        """Compact the newest folders of each segment that exceeds ``FOLDERS_PER_SEGMENT``.

        An older folder is included only if it is at most twice the combined size of the newer
        ones, so small corrections never trigger a rewrite of a whole month.
        """
        retained, to_merge = {}, []
        for segment, paths in folders.items():
            if len(paths) > FOLDERS_PER_SEGMENT:
                sizes = [
                    self._files.size(f"{self.path}/loads/{folder}") for folder in paths
                ]
                merge_start = len(paths) - 2
                while merge_start and sizes[merge_start - 1] <= 2 * sum(
                    sizes[merge_start:]
                ):
                    merge_start -= 1
                retained[segment] = paths[:merge_start]
                to_merge += paths[merge_start:]
        if not to_merge:
            return folders
        # Keep tombstones as long as an older folder may still contain the deleted row.
        has_older = self.layout.segment().isin(
            [segment for segment in retained if retained[segment]]
        )
        latest_df = latest(self._scan(to_merge), self.keys, [LOAD])
        for segment, folder in self._write(
            latest_df.filter(has_older | ~F.col(DELETED))
        ).items():
            retained[segment].append(folder)
        return folders | retained
