"""Web archives: writing pages as WARC records and reading archives in pieces.

Pages with the same payload are stored once.  The others are revisit records,
which name the record that holds it.

Archives are read by byte ranges, so one large file is shared by many tasks.
Every record is a gzip member of its own.  A task looks for the bytes that open a
member, makes sure by decoding what follows, and reads all records that start
inside its range, the last one to its end.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.plans.storage import new_work_dir
from candela.sources.tables import read_table

RANGE_BYTES = 32 << 20
READ_BYTES = 256 << 10
BATCH_BYTES = 8 << 20
MAX_TASKS = 100_000
SALTS = 64

MEMBER = b"\x1f\x8b\x08"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_RECORD = "urn:page:"
WRITTEN = "path string, records long"
RECORDS = (
    "path string, position long, record_type string, record_id string, target_uri string, date string, "
    "refers_to string, payload_bytes long, payload_digest string, payload binary"
)


def _store(path: str) -> tuple[FileSystem, str]:
    """The file system of a path as Spark writes it, and the path there."""
    return FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes | None, size: int, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record; without a payload it is a revisit of the record of page ``refers_to``."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode() + (payload or b"")
    name = lambda i: f"<{PAGE_RECORD}{'' if i is None else i}>"
    fields = {
        "WARC-Type": "revisit" if payload is None else "response",
        "WARC-Record-ID": name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url else None,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": SAME_PAYLOAD if payload is None else None,
        "WARC-Refers-To": name(refers_to) if payload is None else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{field}: {value}\r\n" for field, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def _member(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def mark_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Decide for each row of ``pages`` (page_id, url, html) whether its payload is stored.

    Of equal payloads of at least ``least_bytes`` the row with the largest page_id
    holds it; of repeated rows one does.  The rows of a payload are dealt out by a
    salt, so one that very many pages share is spread over tasks.
    """
    rows = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"),
        F.pmod(F.xxhash64("page_id"), F.lit(SALTS)).alias("salt"),
    ).withColumns({"size": F.octet_length("payload").cast("long"), "digest": F.sha1("payload")})
    # A missing page_id comes before all others, as it does in a maximum over structs.
    largest = F.max(F.struct("page_id", "salt")).alias("largest")
    groups = rows.groupBy("digest", "salt").agg(largest)
    groups = groups.select("digest", "salt", F.max("largest").over(Window.partitionBy("digest")).alias("holder"))
    place = F.row_number().over(Window.partitionBy("digest", "salt").orderBy(F.desc("page_id")))
    holds = (F.col("size") < least_bytes) | ((F.col("salt") == F.col("holder.salt")) & (F.col("place") == 1))
    return rows.join(groups.hint("merge"), ["digest", "salt"]).withColumn("place", place).select(
        "page_id",
        "url",
        F.when(holds, F.col("payload")).alias("payload"),
        "size",
        F.col("digest"),
        F.when(~holds, F.col("holder.page_id")).alias("refers_to"),
    )


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0) -> int:
    """Write ``pages`` (page_id, url, html) as ``*.warc.gz`` files to the folder ``path``; returns the number of records.

    Every row gives one record, with its html in UTF-8 as payload; null counts as
    empty.  White space and characters outside ASCII in a url are percent-encoded.
    ``date`` is the time of capture that the records state.  A file appears under
    its final name once it is whole, so tasks can be repeated.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, store = TaskContext.get(), _store(path)
        name = f"{store[1].rstrip('/')}/part-{task.partitionId():05d}.warc.gz"
        draft = f"{store[1].rstrip('/')}/_draft-{task.partitionId():05d}-{task.taskAttemptId()}"
        records = 0
        with store[0].open_output_stream(draft, compression=None) as file:
            for batch in batches:
                for row in batch.to_pylist():
                    row["digest"] = base64.b32encode(bytes.fromhex(row["digest"])).decode()
                    file.write(_member(record(**row, date=date)))
                    records += 1
        store[0].move(draft, name)
        yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([records])], names=["path", "records"])

    store, folder = _store(path)
    store.create_dir(folder, recursive=True)
    return mark_revisits(pages, least_bytes).mapInArrow(write, WRITTEN).agg(F.coalesce(F.sum("records"), F.lit(0))).first()[0]


@dataclass
class Archive:
    """An open archive of ``size`` bytes."""

    file: pa.NativeFile
    size: int

    def at(self, position: int, n: int) -> bytes:
        self.file.seek(position)
        return self.file.read(min(n, self.size - position))

    def first_record(self, position: int, end: int) -> int | None:
        """The first place in ``position`` to ``end`` at which a record starts."""
        while position < end:
            # A member's opening bytes can lie across the end of what is read.
            data = self.at(position, min(READ_BYTES, end - position + len(MEMBER) - 1))
            found = data.find(MEMBER)
            while found >= 0 and position + found < end:
                if self._opens_record(position + found):
                    return position + found
                found = data.find(MEMBER, found + 1)
            position += max(len(data) - len(MEMBER) + 1, 1)
        return None

    def _opens_record(self, position: int) -> bool:
        try:
            return zlib.decompressobj(31).decompress(self.at(position, 4096), 5) == b"WARC/"
        except zlib.error:
            return False

    def member(self, position: int) -> tuple[bytes | None, int]:
        """The content of the member at ``position``, null if it is damaged, and where the next one starts."""
        reader, parts, place = zlib.decompressobj(31), [], position
        try:
            while not reader.eof:
                data = self.at(place, READ_BYTES)
                if not data:
                    return None, self.size
                parts.append(reader.decompress(data))
                place += len(data)
        except zlib.error:
            return None, position + 1
        return b"".join(parts), place - len(reader.unused_data)

    def records(self, start: int, end: int) -> Iterator[tuple[int, bytes | None]]:
        """Position and content of every record that starts in the range."""
        position = self.first_record(start, end)
        while position is not None:
            content, after = self.member(position)
            yield position, content
            whole = content is not None and after < end and self._opens_record(after)
            position = after if whole else self.first_record(after, end)


def _fields(head: bytes) -> dict[str, str]:
    lines = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def parse_record(content: bytes | None) -> tuple:
    """Type, id, target, date, referred record, payload size, digest and payload of a record."""
    if content is None:
        return "damaged", None, None, None, None, None, None, None
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = _fields(head)
    length = fields.get("content-length", "")
    payload = rest[: int(length)] if length.isdigit() else rest
    said = fields.get("warc-payload-digest", "").rpartition(":")[2] or None
    size = len(payload)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        stated = _fields(http).get("content-length", "")
        size = int(stated) if fields.get("warc-type") == "revisit" and stated.isdigit() else len(payload)
    revisit = fields.get("warc-type") == "revisit"
    name = lambda field: fields[field].strip("<>") if field in fields else None
    return (
        fields.get("warc-type"),
        name("warc-record-id"),
        name("warc-target-uri"),
        fields.get("warc-date"),
        name("warc-refers-to"),
        size,
        said if revisit else _digest(payload),
        None if revisit else payload,
    )


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    names, types = zip(*(column.split() for column in RECORDS.split(", ")))
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(zip(*rows), types)], names=list(names))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in batch.to_pylist():
            store, path = _store(part["path"])
            rows, held = [], 0
            with store.open_input_file(path) as file:
                for position, content in Archive(file, part["length"]).records(part["start"], part["end"]):
                    rows.append((part["path"], position, *parse_record(content)))
                    held += len(content or b"")
                    if held > BATCH_BYTES:
                        yield _batch(rows)
                        rows, held = [], 0
            if rows:
                yield _batch(rows)


def read_archives(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of the ``*.warc.gz`` files in the folder ``path``, each file read in ranges of ``range_bytes``.

    Returns path, position, record_type, record_id, target_uri, date, refers_to,
    payload_bytes, payload_digest and payload.  Sizes and digests of stored payloads
    are computed from them.  A revisit has no payload; its size and digest are those
    it states.  A record that can't be decompressed to its end gives a row of the type
    ``damaged``; one whose first bytes are damaged isn't recognised as a record.
    An archive stored inside a record without compression can't be told from records
    of the file itself where a range starts in it.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path).select("path", "length")
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long"))).alias("start")
    ranges = files.where("length > 0").select("path", "length", starts)
    ranges = ranges.withColumn("end", F.least(F.col("start") + range_bytes, F.col("length")))
    return ranges.repartition(min(max(ranges.count(), 1), MAX_TASKS)).mapInArrow(_read, RECORDS)


def archived_pages(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """The whole ``pages`` table as read back from archives, which are written to ``location`` or a new folder.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to.
    """
    path = location or new_work_dir(spark, "page-archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    number = lambda name: F.nullif(F.substring_index(name, ":", -1), F.lit("")).cast("long")
    return read_archives(spark, path).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to")
    )
