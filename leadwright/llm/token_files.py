"""Token ids of a corpus as length-delimited binary record files with an offset index.

A record is framed as::

    length    unsigned 64-bit
    checksum  of the length: masked CRC-32C, unsigned 32-bit
    data      ``length`` bytes
    checksum  of the data, likewise

Its data are the document's id (signed 64-bit) and its token ids, two or four bytes each; all
numbers are little-endian. Beside every record file lies an index of unsigned 64-bit offsets, one
per record, so that records can be read in any order. Only files named in the returned manifest
belong to the corpus: a task that is run again writes new files, and those of a lost attempt are
never read.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadwright.functions.materialize import materialize
from leadwright.llm.checksums import crc32c, masked
from leadwright.llm.rows import ROWS_AT_ONCE, as_batch, texts_of
from leadwright.llm.word_ids import shared_encoder
from leadwright.session import new_run_dir

END_ID = 1
NO_ID = -(1 << 63)
HEADER = np.dtype([("length", "<u8"), ("checksum", "<u4")])


def framed(payloads: list[bytes]) -> list[bytes]:
    """Each payload with its length and both checksums."""
    lengths = np.array([len(payload) for payload in payloads], "<u8")
    headers = np.zeros(len(payloads), HEADER)
    headers["length"] = lengths
    headers["checksum"] = masked(crc32c([length.tobytes() for length in lengths]))
    checks = masked(crc32c(payloads)).astype("<u4")
    return [b"".join((head.tobytes(), data, check.tobytes())) for head, data, check in zip(headers, payloads, checks, strict=True)]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str | None = None,
    end_id: int = END_ID,
    id_bytes: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Write every document's ids, ``end_id`` last, in ascending order of document id.

    Returns the manifest: ``part`` (files in order), ``path``, ``n_records``, ``n_tokens`` and
    ``id_bytes``. ``folder`` may be any place that all executors reach. Null and empty texts hold
    the end id alone. Rows repeating an id are ordered by text; rows without an id come first. Two
    bytes an id are enough for vocabularies of up to 65,536; a larger id fails the job. An empty
    table gives no files.
    """
    make, number = shared_encoder(docs.sparkSession, tokenizer), np.dtype(f"<u{id_bytes}")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        store, base = fs.FileSystem.from_uri(folder)
        path = f"{base}/tokens-{part:05d}-{uuid.uuid4().hex}"
        encode, end = make(), np.array([end_id], "<u4").tobytes()
        offsets, tokens, place = [], 0, 0
        store.create_dir(base, recursive=True)
        with store.open_output_stream(f"{path}.rec") as file:
            for batch in batches:
                for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                    rows = batch.slice(start, ROWS_AT_ONCE)
                    payloads = []
                    for doc_id, text in zip(*(column.to_pylist() for column in rows.columns), strict=True):
                        ids = np.frombuffer(encode(text) + end, "<u4")
                        if int(ids.max()) >> 8 * id_bytes:
                            raise ValueError(f"token id {ids.max()} does not fit {id_bytes} bytes")
                        tokens += len(ids)
                        key = np.array([NO_ID if doc_id is None else doc_id], "<i8")
                        payloads.append(key.tobytes() + ids.astype(number).tobytes())
                    for record in framed(payloads):
                        offsets.append(place)
                        place += file.write(record)
        with store.open_output_stream(f"{path}.idx") as file:
            file.write(np.array(offsets, "<u8").tobytes())
        if offsets:
            yield as_batch([[part], [path], [len(offsets)], [tokens], [id_bytes]], names)

    schema = "part bigint, path string, n_records bigint, n_tokens bigint, id_bytes bigint"
    names = [field.split()[0] for field in schema.split(", ")]
    # Ranges are chosen from a sample of the sort keys on the driver: ids alone, no texts.
    ordered = texts_of(docs, id_col, text_col).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return materialize(ordered.mapInArrow(write, schema).withColumn("folder", F.lit(folder)))


def read_records(path: str, folder: str, records: np.ndarray | None = None) -> Iterator[bytes]:
    """Payloads of one file: all in order, or those of the given numbers in the order given."""
    store, _ = fs.FileSystem.from_uri(folder)

    def record(file) -> bytes:
        head = file.read(HEADER.itemsize)
        return head and head + file.read(int.from_bytes(head[:8], "little") + 4)

    if records is None:
        with store.open_input_stream(f"{path}.rec", buffer_size=1 << 20) as file:
            yield from _checked(iter(lambda: record(file), b""))
        return
    with store.open_input_stream(f"{path}.idx") as file:
        offsets = np.frombuffer(file.read(), "<u8")
    with store.open_input_file(f"{path}.rec") as file:
        yield from _checked(record(file) for place in offsets[records].tolist() if file.seek(place) >= 0)


def _checked(records: Iterator[bytes]) -> Iterator[bytes]:
    """Payloads of records; many checksums are computed at a time."""
    while some := list(islice(records, ROWS_AT_ONCE)):
        payloads = [record[HEADER.itemsize : -4] for record in some]
        if framed(payloads) != some:
            raise ValueError("a record does not match its checksums")
        yield from payloads


def token_digests(manifest: DataFrame) -> DataFrame:
    """Read all files back: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` per record.

    ``start`` counts the ids of all records before; ``ids_crc32`` is the checksum of the record's
    ids as little-endian unsigned 32-bit integers.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                start, rows = file["start"], []
                for payload in read_records(file["path"], file["folder"]):
                    ids = np.frombuffer(payload, f"<u{file['id_bytes']}", offset=8).astype("<u4")
                    doc_id = int(np.frombuffer(payload, "<i8", 1)[0])
                    rows.append((None if doc_id == NO_ID else doc_id, start, len(ids), zlib.crc32(ids)))
                    start += len(ids)
                    if len(rows) == ROWS_AT_ONCE:
                        yield as_batch([pa.array(column, pa.int64()) for column in zip(*rows, strict=True)], names)
                        rows = []
                if rows:
                    yield as_batch([pa.array(column, pa.int64()) for column in zip(*rows, strict=True)], names)

    names = ["doc_id", "start", "n_tokens", "ids_crc32"]
    spread = files.repartition(max(1, manifest.count()))
    return spread.mapInArrow(read, ", ".join(f"{name} bigint" for name in names))


def corpus_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token files of all documents to the shared folder and read them back."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return token_digests(write_token_files(docs, new_run_dir(spark, "token-files")))
