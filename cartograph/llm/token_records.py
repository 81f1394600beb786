"""Token files for training: length-delimited binary records and a separate offset index.

A shard is a sequence of frames::

    uint64 length | uint32 masked CRC-32 of those 8 bytes | payload | uint32 masked CRC-32 of the payload

all little-endian.  The payload is one document: a byte with the width of an id (2 or 4), then its
ids, the end-of-document id last.  A checksum ``c`` is stored rotated right by 15 bits plus a
constant, so that checksums of data that itself holds checksums stay meaningful.

The index is a Parquet table with one row per document (file, byte offset, ids before it in the
shard), so a reader can fetch documents in any order without scanning the shards.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartograph.llm.encoding import default_tokenizer, encoder
from cartograph.plans.common import store
from cartograph.session import local_path, run_folder
from cartograph.sources.tables import read_table

END_OF_DOCUMENT = 2
_MASK_DELTA = 0xA282EAD8
_HEADER = struct.Struct("<QI")
_CHECKSUM = struct.Struct("<I")

INDEX_SCHEMA = "doc_id long, shard int, path string, offset long, first long, n_tokens long"
SEQUENCE_SCHEMA = "doc_id long, shard int, first long, n_tokens long, ids binary"


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """One record as it stands in a shard."""
    length = struct.pack("<Q", len(payload))
    return b"".join((length, _CHECKSUM.pack(masked_checksum(length)), payload,
                     _CHECKSUM.pack(masked_checksum(payload))))


def read_frame(file) -> bytes:
    """The payload of the record at the file's position; raises ValueError if it is damaged."""
    head = file.read(_HEADER.size)
    if len(head) < _HEADER.size:
        raise ValueError("record header is cut short")
    length, checksum = _HEADER.unpack(head)
    if masked_checksum(head[:8]) != checksum:
        raise ValueError("record length is damaged")
    rest = file.read(length + _CHECKSUM.size)
    if len(rest) < length + _CHECKSUM.size or masked_checksum(rest[:length]) != _CHECKSUM.unpack(rest[length:])[0]:
        raise ValueError("record payload is damaged")
    return rest[:length]


def _file_system(folder: str):
    from pyarrow import fs

    path = local_path(folder)
    return (fs.LocalFileSystem(), path) if path else fs.FileSystem.from_uri(folder)


def write_token_records(docs: DataFrame, folder: str, tokenizer_path: str | None = None,
                        end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into shards under ``folder`` and return the stored index.

    Shards and the records in them ascend by doc_id (nulls first; rows that repeat an id by a hash
    of their text).  A null or empty text is a record with the end id alone.  A repeated attempt of
    a task writes a file of its own and only the attempt that Spark commits is in the index, so
    lost executors leave no wrong or missing records.  ``folder`` must be shared by all executors.
    """
    tokenizer_path = tokenizer_path or default_tokenizer()

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer_path)
        width, end = bytes([words.width]), words.pack([end_id])
        file_system, base = _file_system(folder)
        shard = TaskContext.get().partitionId()
        path = f"{base}/shard-{shard:06d}-{uuid.uuid4().hex}.rec"
        out, offset, first = None, 0, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                file_system.create_dir(base, recursive=True)
                out = file_system.open_output_stream(path)
            offsets, firsts, sizes = [], [], []
            for text in batch.column(1):
                ids = words.encode(text.as_py() or "") + end
                record = frame(width + ids)
                out.write(record)
                offsets.append(offset)
                firsts.append(first)
                sizes.append(len(ids) // words.width)
                offset += len(record)
                first += sizes[-1]
            n = batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([shard] * n, pa.int32()), pa.array([path] * n),
                 pa.array(offsets, pa.int64()), pa.array(firsts, pa.int64()), pa.array(sizes, pa.int64())],
                names=["doc_id", "shard", "path", "offset", "first", "n_tokens"])
        if out is not None:
            out.close()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = (rows.withColumn("tie", F.xxhash64("text"))
               .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
               .select("doc_id", "text"))
    return store(ordered.mapInArrow(write_shard, INDEX_SCHEMA), f"{folder}/index")


def read_token_records(index: DataFrame) -> DataFrame:
    """Read the documents that ``index`` lists; ``ids`` are little-endian uint32 values.

    Raises if a record's checksums do not match.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file = None, None
        for batch in batches:
            sequences = []
            for where, offset in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                if where != path:
                    if file is not None:
                        file.close()
                    file_system, inside = _file_system(where)
                    path, file = where, file_system.open_input_file(inside)
                file.seek(offset)
                payload = read_frame(file)
                sequences.append(np.frombuffer(payload, f"<u{payload[0]}", offset=1).astype("<u4").tobytes())
                if len(sequences) == 256:
                    yield _sequences(batch, sequences)
                    batch, sequences = batch.slice(256), []
            if sequences:
                yield _sequences(batch, sequences)
        if file is not None:
            file.close()

    return index.select(*[c.split()[0] for c in INDEX_SCHEMA.split(", ")]).mapInArrow(read, SEQUENCE_SCHEMA)


def _sequences(batch: pa.RecordBatch, sequences: list[bytes]) -> pa.RecordBatch:
    rows = batch.slice(0, len(sequences))
    return pa.RecordBatch.from_arrays(
        [rows.column(0), rows.column(1), rows.column(4), rows.column(5), pa.array(sequences, pa.binary())],
        names=["doc_id", "shard", "first", "n_tokens", "ids"])


def stream_positions(index: DataFrame) -> DataFrame:
    """Per shard, the number of ids in all shards before it (one row per shard)."""
    totals = index.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("shard_start"))


def describe_token_records(index: DataFrame) -> DataFrame:
    """What the stored files hold: each document's start in the whole stream, length and CRC-32."""
    found = read_token_records(index).select(
        "doc_id", "shard", "first", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    return (found.join(stream_positions(index), "shard")
            .select("doc_id", (F.col("shard_start") + F.col("first")).alias("start"), "n_tokens", "ids_crc32"))


def token_record_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the documents table as token records and report every document as read back."""
    docs = read_table(spark, tables_dir, "documents")
    return describe_token_records(write_token_records(docs, run_folder(spark, "token-records")))
