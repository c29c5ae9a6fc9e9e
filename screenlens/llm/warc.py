"""Web archives in seekable Zstandard bundles.

Every page becomes a WARC record. Records are grouped into independent Zstandard frames, and a bundle
ends with a seek table in the public seekable format, so any reader can jump to a frame, and plain
Zstandard tools can still read the whole file. An index maps each record to its frame and to its
place inside the frame.

Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the smallest page_id is
written in full and the others as revisits of it (of rows equal in page_id too, that with the smallest
URL). A revisit keeps the HTTP header, so the payload's
length and digest are known without it.

Defined cases: a null payload counts as empty; a null URL leaves out the record's target; white space
in a URL is percent-encoded; repeated page ids give a record each; a page without an id can revisit
another, but nothing can refer to it, so payloads that only such pages have are written each time; payloads of any length are written
whole, in a frame of their own where needed; an empty table gives an empty index; other columns
aren't read.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Callable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlens.llm.folders import attempt_file, new_folder, read_range, write_file

FRAME_BYTES = 1 << 20
READ_TASKS = 10_000
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = (
    "page_id long, address string, frame_start long, frame_length long, record_start long, record_length long"
)
_CONTROL = re.compile(r"[\x00-\x20\x7f]")


def record(
    page_id: int | None, url: str | None, payload: bytes, n_bytes: int, digest: str, refers_to: int | None, date: str
) -> bytes:
    """One WARC record; a revisit when ``refers_to`` names another page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {n_bytes}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if url is not None:
        lines.append("WARC-Target-URI: " + _CONTROL.sub(lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes, bytes]:
    """The WARC headers, the HTTP header and the payload of a record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, http, payload


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing skippable frame, from the compressed and plain size of every frame."""
    entries = b"".join(struct.pack("<II", *sizes) for sizes in frames)
    footer = struct.pack("<IBI", len(frames), 0, SEEKABLE)
    return struct.pack("<II", SKIPPABLE, len(entries) + len(footer)) + entries + footer


def read_seek_table(tail: bytes) -> list[tuple[int, int]]:
    """The sizes of a bundle's frames, from its last bytes."""
    n, _, magic = struct.unpack("<IBI", tail[-9:])
    if magic != SEEKABLE:
        raise ValueError("the file has no seek table")
    return [struct.unpack_from("<II", tail, len(tail) - 9 - 8 * (n - k)) for k in range(n)]


def with_originals(pages: DataFrame, folder: str, least_bytes: int = 100) -> DataFrame:
    """Pages with their payload's size and digest, and the page that has the same payload, if any.

    The first row of every repeated payload is noted in a small table in the folder, so Spark knows its
    size when it joins the payloads with it.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        "url",
        html.alias("html"),
        F.octet_length(html).cast("long").alias("n_bytes"),
        F.sha2(html, 256).alias("digest"),
    )
    counted = rows.where(F.col("n_bytes") >= least_bytes).groupBy("digest", "page_id", "url").agg(F.count("*").alias("n"))
    named = F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url", "n"))
    firsts = counted.groupBy("digest").agg(F.min(named).alias("first"), F.sum("n").alias("n_rows"))
    firsts = firsts.where("n_rows > 1 AND first IS NOT NULL").select("digest", "first", (F.col("first.n") > 1).alias("repeats"))
    # Apart by folder, so the usual case of no repeated rows doesn't read the payloads again.
    firsts.write.partitionBy("repeats").parquet(f"{folder}/originals")
    firsts = pages.sparkSession.read.schema(firsts.schema).parquet(f"{folder}/originals")

    is_first = F.col("page_id").eqNullSafe(F.col("first.page_id")) & F.col("url").eqNullSafe(F.col("first.url"))
    columns = ("page_id", "url", "html", "n_bytes", "digest")
    joined = rows.join(firsts, "digest", "left")
    plain = joined.where(~(F.coalesce("repeats", F.lit(False)) & is_first)).select(*columns, F.when(~is_first, F.col("first.page_id")).alias("refers_to"))
    # Rows that are equal in full can't be told apart: count them, and write the first one out.
    repeated = (
        rows.join(firsts.where("repeats"), "digest")
        .where(is_first)
        .groupBy("page_id", "url", "n_bytes", "digest")
        .agg(F.min("html").alias("html"), F.count("*").alias("n"))
        .select("*", F.explode(F.sequence(F.lit(1).cast("long"), "n")).alias("k"))
        .withColumn("html", F.when(F.col("k") == 1, F.col("html")))
        .select(*columns, F.when(F.col("k") > 1, F.col("page_id")).alias("refers_to"))
    )
    return plain.unionByName(repeated)


def bundle_writer(folder: str, date: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """What a task does: write its pages into a bundle of its own and return their places."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        address = attempt_file(folder, ".warc.zst")
        index: list[tuple] = []

        def frames() -> Iterator[bytes]:
            packer, sizes = zstandard.ZstdCompressor(level=3), []
            records, places, size, at = [], [], 0, 0

            def packed() -> bytes:
                nonlocal size, at
                data = packer.compress(b"".join(records))
                index.extend((page_id, address, at, len(data), start, length) for page_id, start, length in places)
                sizes.append((len(data), size))
                at += len(data)
                records.clear(), places.clear()
                size = 0
                return data

            for batch in batches:
                for start in range(0, batch.num_rows, 64):
                    for row in batch.slice(start, 64).to_pylist():
                        payload = row["html"].encode() if row["refers_to"] is None else b""
                        data = record(
                            row["page_id"], row["url"], payload, row["n_bytes"], row["digest"], row["refers_to"], date
                        )
                        if records and size + len(data) > FRAME_BYTES:
                            yield packed()
                        places.append((row["page_id"], size, len(data)))
                        records.append(data)
                        size += len(data)
            if records:
                yield packed()
            yield seek_table(sizes)

        write_file(address, frames())
        if index:
            names = [c.split()[0] for c in INDEX.split(", ")]
            kinds = [pa.string() if n == "address" else pa.int64() for n in names]
            columns = [pa.array(c, k) for c, k in zip(zip(*index, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names)

    return write


def write_bundles(pages: DataFrame, folder: str, date: str, least_bytes: int = 100) -> DataFrame:
    """Write one bundle per partition and return the index of all records, kept beside them as Parquet.

    The index names the bundles that count. A repeated attempt of a task writes a bundle of its own.
    """
    with_originals(pages, folder, least_bytes).mapInArrow(bundle_writer(folder, date), INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def read_bundles(index: DataFrame) -> DataFrame:
    """Every record of an index, read from its frame.

    Columns: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``, ``url``.
    The digest of a response is computed from what was read. Frames are spread over up to ``READ_TASKS``
    tasks, each of which holds one frame at a time.
    """
    places = ("address", "frame_start", "frame_length")
    frames = index.groupBy(*places).agg(
        F.collect_list(F.struct("page_id", "record_start", "record_length")).alias("records")
    )
    schema = pa.schema(
        [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
        + [("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string())]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            for frame in batch.to_pylist():
                data = unpacker.decompress(read_range(frame["address"], frame["frame_start"], frame["frame_length"]))
                out = []
                for place in frame["records"]:
                    start = place["record_start"]
                    fields, http, payload = parse_record(data[start : start + place["record_length"]])
                    kind = fields["WARC-Type"]
                    if kind == "response":
                        size, digest, original = len(payload), hashlib.sha256(payload).hexdigest(), None
                    else:
                        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                        original = int(fields["WARC-Refers-To"][10:-1])
                    out.append((place["page_id"], size, digest, kind, original, fields.get("WARC-Target-URI")))
                columns = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    # a number of its own keeps Spark from joining these few, small rows into one task
    n_frames = index.select(*places).distinct().count()
    return frames.repartition(min(READ_TASKS, max(1, n_frames))).mapInArrow(
        read,
        "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string",
    )


def archive_pages(spark: SparkSession, pages: DataFrame, date: str) -> DataFrame:
    """Write pages to new bundles and read every record back."""
    return read_bundles(write_bundles(pages, new_folder(spark, "warc"), date))
