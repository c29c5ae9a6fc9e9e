"""Shared folders for files that jobs write and read back, and compressed texts for shuffles."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from screenlens.session import checkpoint_root

# How Arrow names the stores that Spark knows by these schemes.
SCHEMES = {"file": "file", "hdfs": "hdfs", "viewfs": "viewfs", "s3": "s3", "s3a": "s3", "gs": "gs", "abfs": "abfs", "abfss": "abfss"}


def new_folder(spark: SparkSession, job: str) -> str:
    """The address of a new folder for one run, under the session's shared folder."""
    return f"{checkpoint_root(spark)}/screenlens/llm/{job}-{uuid.uuid4().hex}"


def open_store(address: str) -> tuple[fs.FileSystem, str]:
    """The file system of an address and the path in it; Spark's names for S3 are understood too."""
    scheme, found, rest = address.partition("://")
    if found and scheme not in SCHEMES:
        raise ValueError(f"files can't be written to {scheme}://; use one of {', '.join(SCHEMES)}")
    return fs.FileSystem.from_uri(f"{SCHEMES[scheme]}://{rest}" if found else address)


def attempt_file(folder: str, ending: str) -> str:
    """The address of a file that only this attempt of this task writes.

    A job that lists such files in a table finds exactly those of the attempts that Spark accepted.
    Files of lost or doubled attempts may lie beside them, and nothing refers to these.
    """
    context = TaskContext.get()
    return f"{folder}/part-{context.partitionId():06d}-{context.taskAttemptId()}{ending}"


def write_file(address: str, chunks: Iterable[bytes]) -> None:
    system, path = open_store(address)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    # the bytes are written as they are, whatever the file's ending
    with system.open_output_stream(path, compression=None) as out:
        for chunk in chunks:
            out.write(chunk)


def read_range(address: str, start: int, length: int) -> bytes:
    system, path = open_store(address)
    with system.open_input_file(path) as source:
        source.seek(start)
        return source.read(length)


PACKED = "doc_id long, packed binary"


def pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts (``doc_id``, ``text``) compressed for a shuffle, in the columns of ``PACKED``; null is empty."""
    packer = zstandard.ZstdCompressor(level=1)
    for batch in batches:
        packed = [packer.compress((text.as_py() or "").encode()) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(packed, pa.binary())], ["doc_id", "packed"])


@contextmanager
def small_batches(spark: SparkSession, most: str = "8m") -> Iterator[None]:
    """Hand rows to Python in batches of few bytes, as texts and sets of shingles differ much in size."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, most)
    try:
        yield
    finally:
        spark.conf.set(name, before)
