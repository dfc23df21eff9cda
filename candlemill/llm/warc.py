"""Write pages as sharded, byte-for-byte reproducible WARC archives, and read them back.

Pages are range-partitioned by id into shards of about equal size. Each task streams its shard into
files that roll over at a compressed size limit. A file is renamed to its final path only when
complete, and the archive exists only once the manifest of all files is committed. Writes are
idempotent: a retried or speculative task writes the same bytes to the same paths, so executor loss
is safe.

Payloads are shuffled once. Duplicates are detected by digest, and each is flagged by a small
revisit marker row that goes through the same shuffle and sorts just before its page.

Tasks open the files with ``pyarrow.fs``, so the directory must be on a filesystem it can access.
"""

from __future__ import annotations

import hashlib
import io
import math
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlemill.frames import materialize
from candlemill.llm.arrays import BATCH_BYTES, iter_text_slices
from candlemill.llm.columns import literal_struct_array, text_or_empty, uniform
from candlemill.llm.warc_records import (
    Capture,
    CorruptArchiveError,
    build_capture_record,
    build_warcinfo_record,
    read_captures,
)
from candlemill.operators.hot_keys import with_group_aggregates
from candlemill.sources.files import HadoopFileSystem

MANIFEST = "manifest"
MANIFEST_SCHEMA = "file string, records long, bytes long, sha256 string, first_page_id long, last_page_id long"
RECORD_SCHEMA = (
    "page_id long, url string, record_id string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, payload binary, file string"
)
_HEADER_BYTES, _SAMPLES_PER_SHARD = 500, 16


@dataclass(frozen=True)
class ArchiveSpec:
    """Archive layout settings.

    A shard holds about ``shard_bytes`` of uncompressed records, or less if that would leave
    fewer than ``min_shards``. A file stays within ``file_bytes`` unless a single record
    exceeds that. Pages have no capture timestamp, so all records use ``date``.
    """

    shard_bytes: int = 512 << 20
    min_shards: int = 16
    file_bytes: int = 128 << 20
    min_revisit_bytes: int = 100
    date: str = "1970-01-01T00:00:00Z"


def write_warc(
    pages: DataFrame, path: str, spec: ArchiveSpec = ArchiveSpec()
) -> DataFrame:
    """Write a record for each row of ``page_id``, ``url`` and ``html``, and return the manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    stored as a response and all others, including duplicates of that row, as revisits. A row with
    a null id is never referenced. Null html becomes an empty payload, a missing URL becomes
    ``about:blank``, and invalid URL characters are percent-encoded. Other columns are ignored.

    Raises ``FileExistsError`` if ``path`` already holds a committed archive. The directory of an
    interrupted run can be reused.
    """
    spark = pages.sparkSession
    if _is_committed(spark, path):
        raise FileExistsError(f"{path} already holds an archive")
    payload = text_or_empty("html").cast("binary")
    records = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.sha2(payload, 256).alias("digest"),
        "url",
        payload.alias("payload"),
    )
    sizes = materialize(
        records.select("page_id", "digest", F.length("payload").alias("size"))
    )
    bounds = _compute_range_bounds(sizes, spec)
    write = partial(
        _write_shards,
        uri=_to_arrow_uri(spark, path),
        spec=spec,
        schema=_arrow_schema(MANIFEST_SCHEMA),
    )
    manifest = (
        records.unionByName(_find_revisits(sizes, spec), allowMissingColumns=True)
        .withColumn("shard", _range_partition_id(bounds))
        .repartitionById(len(bounds) + 1, "shard")
        .sortWithinPartitions("page_id", "digest", F.asc_nulls_last("original"), "url")
        .mapInArrow(write, MANIFEST_SCHEMA)
    )
    HadoopFileSystem(spark, path).publish_folder(
        f"{path}/{MANIFEST}", manifest.write.json
    )
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return the files of a committed archive, with their sizes, checksums and id ranges."""
    if not _is_committed(spark, path):
        raise FileNotFoundError(f"{path} holds no committed archive")
    return spark.read.schema(MANIFEST_SCHEMA).json(f"{path}/{MANIFEST}")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per response or revisit record from the files listed in the manifest.

    A revisit has a null ``payload``, but the size and digest of the original payload. Every digest
    and each file's record count is verified, and a mismatch fails the job.
    """
    manifest = read_manifest(spark, path)
    read = partial(
        _read_files, uri=_to_arrow_uri(spark, path), schema=_arrow_schema(RECORD_SCHEMA)
    )
    return manifest.repartition(max(1, manifest.count()), "file").mapInArrow(
        read, RECORD_SCHEMA
    )


def _is_committed(spark: SparkSession, path: str) -> bool:
    return HadoopFileSystem(spark, path).exists(f"{path}/{MANIFEST}")


def _to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a Hadoop path to a PyArrow filesystem URI."""
    scheme, _, rest = HadoopFileSystem(spark, path).absolute(path).partition(":")
    return f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"


def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _find_revisits(sizes: DataFrame, spec: ArchiveSpec) -> DataFrame:
    """Find pages whose payload duplicates that of a page with a smaller id (``original``)."""
    duplicates = with_group_aggregates(
        sizes.where(F.col("size") >= spec.min_revisit_bytes),
        ["digest"],
        ["page_id"],
        {"original": F.min("page_id"), "copies": F.count("*")},
        having=F.col("copies") > 1,
    )
    revisits = duplicates.where(~F.col("page_id").eqNullSafe(F.col("original")))
    return revisits.select("page_id", "digest", "original")


def _compute_range_bounds(sizes: DataFrame, spec: ArchiveSpec) -> list[dict]:
    """Return the lower-bound sort key of every shard except the first.

    Spark's built-in range partitioning samples differently from run to run. This deterministic
    sample is based on a hash of the key, weighted by size, and holds a few keys per shard.
    """
    weight = F.col("size") + _HEADER_BYTES
    total_bytes = sizes.select(F.sum(weight)).first()[0] or 1
    shards = max(spec.min_shards, math.ceil(total_bytes / spec.shard_bytes))
    is_sampled = uniform("page_id", "digest") < weight * (
        shards * _SAMPLES_PER_SHARD / total_bytes
    )
    keys = sizes.where(is_sampled).select("page_id", "digest").distinct().toArrow()
    sort_order = [(name, "ascending") for name in keys.column_names]
    keys = keys.sort_by(sort_order, null_placement="at_start")
    bound_indices = sorted(
        {len(keys) * shard // shards for shard in range(shards)} - {0}
    )
    return keys.take(pa.array(bound_indices, pa.int64())).to_pylist()


def _range_partition_id(bounds: list[dict]) -> Column:
    """Count the sorted bounds at or below a row's key, using binary search."""
    keys = literal_struct_array(bounds, "page_id long, digest string")
    steps = F.lit([1 << bit for bit in range(len(bounds).bit_length(), -1, -1)])

    def advance(index: Column, step: Column) -> Column:
        can_advance = F.get(keys, index + step - 1) <= F.struct("page_id", "digest")
        return F.when(can_advance, index + step).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)


def _iter_captures(rows: Iterable[dict], spec: ArchiveSpec) -> Iterator[Capture]:
    """Yield captures from sorted rows, applying each revisit marker to the pages that follow it."""
    for (page_id, digest), group in groupby(rows, itemgetter("page_id", "digest")):
        original_id, counter = None, count()
        for row in group:
            if row["original"] is not None:
                original_id = row["original"]
                continue
            yield Capture(
                page_id, row["url"], row["payload"], digest, next(counter), original_id
            )
            if original_id is None and len(row["payload"]) >= spec.min_revisit_bytes:
                original_id = page_id


def _write_shards(
    batches: Iterable[pa.RecordBatch], uri: str, spec: ArchiveSpec, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    filesystem, path = fs.FileSystem.from_uri(uri)
    chunks = (
        batch[span] for batch in batches for span in iter_text_slices(batch["payload"])
    )
    rows = (row for chunk in chunks for row in chunk.to_pylist())
    for shard, group in groupby(rows, itemgetter("shard")):
        entries = _write_files(
            filesystem, path, shard, _iter_captures(group, spec), spec
        )
        yield pa.RecordBatch.from_pylist(list(entries), schema)


def _write_files(
    filesystem: fs.FileSystem,
    path: str,
    shard: int,
    pages: Iterable[Capture],
    spec: ArchiveSpec,
) -> Iterator[dict]:
    """Write one shard's files and yield a manifest entry for each."""
    records = ((page.page_id, build_capture_record(page, spec.date)) for page in pages)
    (page_id, record), file_counter = next(records, (None, None)), count()
    while record:
        name = f"pages-{shard:06d}-{next(file_counter):05d}.warc.gz"
        tmp_path = f"{path}/.{name}.{uuid.uuid4().hex}.open"
        warcinfo = build_warcinfo_record(name, spec.date)
        entry = {"file": name, "records": 0, "first_page_id": page_id}
        checksum = hashlib.sha256(warcinfo)
        size = len(warcinfo)
        with filesystem.open_output_stream(
            tmp_path, compression=None, buffer_size=1 << 20
        ) as file:
            file.write(warcinfo)
            while record and (
                size + len(record) <= spec.file_bytes or not entry["records"]
            ):
                file.write(record)
                checksum.update(record)
                size += len(record)
                entry.update(records=entry["records"] + 1, last_page_id=page_id)
                page_id, record = next(records, (None, None))
        filesystem.move(tmp_path, f"{path}/{name}")
        yield {**entry, "bytes": size, "sha256": checksum.hexdigest()}


def _read_files(
    batches: Iterable[pa.RecordBatch], uri: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    filesystem, path = fs.FileSystem.from_uri(uri)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        rows, buffered_bytes, num_read = [], 0, 0
        with filesystem.open_input_stream(
            f"{path}/{entry['file']}", compression="gzip"
        ) as file:
            for num_read, row in enumerate(
                read_captures(io.BufferedReader(file, 1 << 16)), 1
            ):
                rows.append({**row, "file": entry["file"]})
                buffered_bytes += len(row["payload"] or b"") + _HEADER_BYTES
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        if num_read != entry["records"]:
            raise CorruptArchiveError(
                f"{entry['file']} has {num_read} records, not {entry['records']}"
            )
        yield pa.RecordBatch.from_pylist(rows, schema)
