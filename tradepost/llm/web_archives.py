"""Web pages as dictionary-compressed WARC archives.

Each archive file is a series of zstandard frames: a skippable frame that holds
a dictionary made from the file's own records, then one frame per record,
compressed with it.  Any record can be read alone, and small pages compress
almost as well as large ones.  A page whose payload another page holds too is
written as a revisit record that refers to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepost.llm.shared_files import fresh_folder, new_file, one_task_each

#: The skippable frame that holds a dictionary: this magic number, its length, the dictionary.
DICTIONARY_FRAME = struct.Struct("<II")
DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 112_640
#: Records kept back at a file's start to make its dictionary from, in bytes.
SAMPLE_BYTES = 8 << 20
#: Payloads shorter than this are never worth a revisit record.
LEAST_REVISIT = 1000
READ_BYTES = 1 << 20


def _record(kind: str, headers: list[tuple[str, str | None]], block: bytes) -> bytes:
    lines = [f"WARC-Type: {kind}", *(f"{k}: {v}" for k, v in headers if v is not None), f"Content-Length: {len(block)}"]
    return b"WARC/1.1\r\n" + "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _page_uri(page: int | None) -> str:
    return f"<urn:page:{'none' if page is None else page}>"


def _address(url: str | None) -> str | None:
    """The address without white space and control characters, which would break a header."""
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url) if url else None


def page_record(page: int | None, url: str | None, html: str | None, refers_to: int | None, date: str) -> bytes:
    """A response record with the whole page, or a revisit record with its HTTP header alone."""
    payload = (html or "").encode()
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = [
        ("WARC-Record-ID", _page_uri(page)), ("WARC-Date", date), ("WARC-Target-URI", _address(url)), ("WARC-Payload-Digest", digest),
        ("Content-Type", "application/http; msgtype=response"),
    ]
    if refers_to is None:
        return _record("response", headers, http + payload)
    profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    return _record("revisit", [*headers, ("WARC-Profile", profile), ("WARC-Refers-To", _page_uri(refers_to))], http)


class ArchiveWriter:
    """Writes one archive.  Records wait until there is enough to make a dictionary from."""

    def __init__(self, file, date: str):
        self.file, self.waiting, self.size, self.compress = file, [], 0, None
        self.add(_record("warcinfo", [("WARC-Record-ID", "<urn:page:info>"), ("WARC-Date", date), ("Content-Type", "application/warc-fields")], b"format: WARC File Format 1.1\r\n"))

    def add(self, record: bytes) -> None:
        if self.compress:
            self.file.write(self.compress(record))
            return
        self.waiting.append(record)
        self.size += len(record)
        if self.size >= SAMPLE_BYTES:
            self._begin()

    def _begin(self) -> None:
        try:
            made = zstandard.train_dictionary(min(DICTIONARY_BYTES, max(1024, self.size // 20)), self.waiting, k=256, d=8)
        except zstandard.ZstdError:  # too few or too short records to find anything in common
            made = zstandard.ZstdCompressionDict(b"".join(self.waiting)[-DICTIONARY_BYTES:], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        content = made.as_bytes()
        self.file.write(DICTIONARY_FRAME.pack(DICTIONARY_MAGIC, len(content)) + content)
        self.compress = zstandard.ZstdCompressor(level=6, dict_data=made, write_content_size=True).compress
        for record in self.waiting:
            self.file.write(self.compress(record))
        self.waiting = []

    def close(self) -> None:
        if not self.compress:
            self._begin()
        self.file.close()


def read_records(file) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of an archive, one record in memory at a time."""
    magic, size = DICTIONARY_FRAME.unpack(file.read(DICTIONARY_FRAME.size))
    if magic != DICTIONARY_MAGIC:
        raise ValueError("not an archive with a dictionary")
    content = file.read(size)
    trained = content[:4] == struct.pack("<I", 0xEC30A437)
    made = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_FULLDICT if trained else zstandard.DICT_TYPE_RAWCONTENT)
    decompressor = zstandard.ZstdDecompressor(dict_data=made)
    rest = file.read(READ_BYTES)
    while rest:
        frame, record = decompressor.decompressobj(), []
        while not frame.eof:
            record.append(frame.decompress(rest))
            rest = frame.unused_data if frame.eof else file.read(READ_BYTES)
            if not rest and not frame.eof:
                raise ValueError("the archive ends within a record")
        rest = rest or file.read(READ_BYTES)
        head, _, body = b"".join(record).partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield headers, body[: int(headers["Content-Length"])]


def revisits(pages: DataFrame, least: int = LEAST_REVISIT) -> DataFrame:
    """The pages with refers_to: the largest page id among equal payloads of at
    least ``least`` bytes, null for that page itself and for payloads of their own.

    Only payloads that several pages share are joined back, by their digest; a
    digest that a third of all pages share is counted map-side and split by the
    join's skew handling."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    marked = pages.select("page_id", "url", "html", F.when(F.octet_length("html") >= least, F.sha1(payload)).alias("digest"))
    shared = marked.where("digest is not null").groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1")
    other = F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder"))
    return marked.join(shared.drop("n"), "digest", "left").select("page_id", "url", "html", other.alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, least: int = LEAST_REVISIT, date: datetime | None = None) -> DataFrame:
    """Write a record for every row of ``pages`` (page_id, url, html) to archives in ``folder``.

    Null pages are empty ones, null addresses are left out, and rows without a
    page id get records that name none.  Rows that repeat the page id that
    others refer to are all written in full.  An empty table gives a table of
    no files.  Other columns do not matter.  Returns the table of files,
    written as ``folder``/files: file and n_records."""
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, count = None, 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if writer is None:
                    name, store, path = new_file(folder, ".warc.zst")
                    writer = ArchiveWriter(store.open_output_stream(path), stamp)
                writer.add(page_record(*row, stamp))
                count += 1
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pylist([{"file": name, "n_records": count}])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    revisits(rows, least).mapInArrow(write, "file string, n_records long").write.parquet(f"{folder}/files")
    return pages.sparkSession.read.schema("file string, n_records long").parquet(f"{folder}/files")


def read_archives(spark: SparkSession, folder: str, with_pages: bool = False) -> DataFrame:
    """One row per page record of the archives in ``folder``: page_id, payload_bytes,
    payload_digest (hex SHA-1), record_type, refers_to, url and, with
    ``with_pages``, html (null for revisits).  A payload that does not match its
    digest fails the read."""

    def number(uri: str | None) -> int | None:
        value = (uri or "none>").rstrip(">").rsplit(":", 1)[-1]
        return None if value == "none" else int(value)

    def page(headers: dict[str, str], block: bytes) -> dict:
        http, _, payload = block.partition(b"\r\n\r\n")
        digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
        full = headers["WARC-Type"] == "response"
        if full and hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"{headers['WARC-Record-ID']} does not match its digest")
        return {
            "page_id": number(headers["WARC-Record-ID"]), "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
            "payload_digest": digest, "record_type": headers["WARC-Type"], "refers_to": number(headers.get("WARC-Refers-To")),
            "url": headers.get("WARC-Target-URI"), "html": payload.decode() if full and with_pages else None,
        }

    fields = [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()), ("html", pa.string())]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column(0).to_pylist():
                store, path = fs.FileSystem.from_uri(folder)
                rows, size = [], 0
                with store.open_input_stream(f"{path}/{name}") as file:
                    for headers, block in read_records(file):
                        if headers["WARC-Type"] != "warcinfo":
                            rows.append(page(headers, block))
                            size += len(block)
                        if len(rows) == 5000 or size > SAMPLE_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, pa.schema(fields))
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, pa.schema(fields))

    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, html string"
    files = spark.read.schema("file string, n_records long").parquet(f"{folder}/files").select("file")
    found = one_task_each(files, "file").mapInArrow(read, schema)
    return found if with_pages else found.drop("html")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives and list what the archives hold."""
    out = fresh_folder(spark, "archives")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), out)
    return read_archives(spark, out)
