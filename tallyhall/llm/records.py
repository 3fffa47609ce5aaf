"""Store token ids as length-delimited, checksummed records with a separate offset index.

``FOLDER/part-NNNNNN.records`` is a sequence of frames, with all numbers little-endian::

    uint64 length | uint32 masked CRC of those 8 bytes | payload | uint32 masked CRC of the payload
    payload: uint8 bytes per id | uint8 doc_id presence flag | int64 doc_id | token ids

The CRC is zlib's CRC-32. It is masked (rotated and offset) because the plain CRC of data that
includes its own CRC is a constant. ``FOLDER/index`` is a Parquet table with one row per record:
``file``, ``offset``, ``size`` (of the frame), ``n_tokens`` and ``start`` (the token count of all
preceding records). The index is written last, so a store is only valid once its index is complete.
"""

import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, expr, lit, xxhash64

from tallyhall.llm.corpus import TEXT
from tallyhall.llm.task_side import PORTION_BYTES
from tallyhall.llm.tokens import Vocabulary
from tallyhall.relational.joins import shuffle_partition_count
from tallyhall.relational.timeline import Timeline, total
from tallyhall.sources import folders
from tallyhall.workspace import stored

_LENGTH_BYTES = 8
_CHECKSUM_BYTES = 4
_HEADER = "<B?q"

# Standard CRC mask offset, as used by TFRecord.
_MASK_OFFSET = 0xA282EAD8


def write_records(
    documents: DataFrame,
    store_dir: str,
    vocabulary: Vocabulary,
    *,
    end_id: int = 1,
    files: int | None = None,
) -> DataFrame:
    """Write one record per document to a new store in ascending ``doc_id`` order and return the index.

    ``files`` sets the number of write tasks and defaults to the shuffle partition count. Each task
    writes one hidden temporary file and renames it on completion; retries write identical bytes.
    ``store_dir`` must be on a file system accessible to both Spark and PyArrow.

    Null or empty text is encoded as just ``end_id``, and text is never split across records. Every
    row is written: duplicate ids are ordered by text hash and null ids sort last. Other columns are
    ignored. Empty input produces an empty index and no record files.
    """
    spark = documents.sparkSession
    if folders.exists(spark, f"{store_dir}/index"):
        raise FileExistsError(f"{store_dir} already holds records")
    uri = folders.qualified_uri(spark, store_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        fs, root = _resolve_filesystem(uri)
        fs.create_dir(root)
        file_id = TaskContext.get().partitionId()
        temp_path = f"{root}/.unfinished-{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path, buffer_size=PORTION_BYTES) as file:
            for batch in chain([first_batch], batches):
                entries = []
                encoded = vocabulary.encoder().encode(batch["text"], end_id)
                for doc_id, ids in zip(
                    batch["doc_id"].to_pylist(), (value.as_py() for value in encoded)
                ):
                    frame = encode_frame(
                        struct.pack(
                            _HEADER,
                            vocabulary.id_bytes,
                            doc_id is not None,
                            doc_id or 0,
                        )
                        + ids
                    )
                    entries.append(
                        (
                            file_id,
                            file.tell(),
                            len(frame),
                            len(ids) // vocabulary.id_bytes,
                        )
                    )
                    file.write(frame)
                yield pa.record_batch(
                    list(np.array(entries).T), ["file", "offset", "size", "n_tokens"]
                )
        fs.move(temp_path, f"{root}/{file_name(file_id)}")

    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    texts = documents.selectExpr("bigint(doc_id) AS doc_id", f"{TEXT} AS text")
    sorted_texts = texts.repartitionByRange(
        files or shuffle_partition_count(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    entries = stored(
        sorted_texts.mapInArrow(
            write_partition, "file bigint, offset bigint, size bigint, n_tokens bigint"
        )
    )
    index = Timeline.of(entries, [], ["file", "offset"]).running(
        entries, start=total("n_tokens")
    )
    index.withColumn("start", expr("start - n_tokens")).write.parquet(
        f"{store_dir}/index"
    )
    return read_index(spark, store_dir)


def read_index(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read the offset index of the store in ``store_dir``."""
    return spark.read.parquet(f"{store_dir}/index")


def read_records(
    index: DataFrame, store_dir: str, *, seed: int | None = None
) -> DataFrame:
    """Read the records referenced by ``index``, in file order or shuffled with ``seed``.

    Each row has ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers). Only
    the index is shuffled, never the token ids. A corrupt or truncated record fails the read.
    """
    uri = folders.qualified_uri(index.sparkSession, store_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _resolve_filesystem(uri)
        for batch in batches:
            entries = batch.to_pandas()
            for _, chunk in entries.groupby(entries["size"].cumsum() // PORTION_BYTES):
                records = {}
                for file_id, file_entries in chunk.groupby("file"):
                    with fs.open_input_file(f"{root}/{file_name(file_id)}") as file:
                        for row_idx, offset, size in file_entries[
                            ["offset", "size"]
                        ].itertuples():
                            records[row_idx] = _parse_payload(
                                decode_frame(
                                    file.read_at(size, offset), f"{file_id}:{offset}"
                                )
                            )
                doc_ids, ids = zip(*(records[row_idx] for row_idx in chunk.index))
                columns = [
                    pa.array(doc_ids, pa.int64()),
                    pa.array(chunk["start"]),
                    pa.array(ids, pa.binary()),
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "ids"])

    sort_key = col("start") if seed is None else xxhash64(lit(seed), "start")
    entries = index.select("file", "offset", "size", "start")
    sorted_entries = entries.repartitionByRange(
        shuffle_partition_count(index.sparkSession), sort_key
    ).sortWithinPartitions(sort_key)
    records = sorted_entries.mapInArrow(
        read_partition, "doc_id bigint, start bigint, ids binary"
    )
    return records.selectExpr("doc_id", "start", "length(ids) DIV 4 AS n_tokens", "ids")


def file_name(file_id: int) -> str:
    """Return the record file name for a value of the index's ``file`` column."""
    return f"part-{file_id:06d}.records"


def encode_frame(payload: bytes) -> bytes:
    """Frame ``payload`` with a length prefix and checksums of the length and the payload."""
    length = len(payload).to_bytes(_LENGTH_BYTES, "little")
    return length + _masked_checksum(length) + payload + _masked_checksum(payload)


def decode_frame(frame: bytes, location: str) -> bytes:
    """Validate the length and checksums of ``frame`` and return its payload."""
    payload = frame[_LENGTH_BYTES + _CHECKSUM_BYTES : -_CHECKSUM_BYTES]
    if encode_frame(payload) != frame:
        raise ValueError(f"Damaged record at file:offset {location}")
    return payload


def _masked_checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return (((crc >> 15 | crc << 17) + _MASK_OFFSET) & 0xFFFFFFFF).to_bytes(
        _CHECKSUM_BYTES, "little"
    )


def _parse_payload(payload: bytes) -> tuple[int | None, bytes]:
    id_bytes, has_doc_id, doc_id = struct.unpack_from(_HEADER, payload)
    ids = np.frombuffer(payload, f"<u{id_bytes}", offset=struct.calcsize(_HEADER))
    return doc_id if has_doc_id else None, ids.astype("<u4").tobytes()


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
