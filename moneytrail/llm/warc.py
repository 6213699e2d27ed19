"""Web pages as WARC archives: written in key order, rolled by compressed size, read back.

Tasks write each file under a temporary name and move it to its final one when it is
complete. A table of the files, written last, is the commit: readers open only what it
lists. Names, headers and bytes follow from the rows and the settings, so a task that runs
again after a lost executor puts the same files in place.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moneytrail.sources.workspace import new_run_folder

ROLL_BYTES = 64 << 20
DATE = "2000-01-01T00:00:00Z"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FILES = "file string, records long, bytes long, sha256 string"
_READ = "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, payload string"


def _header(value: str) -> str:
    """A header value on one line: control characters and spaces become percent escapes."""
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", value)


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str = DATE) -> bytes:
    """One uncompressed WARC record with regenerated headers; a revisit leaves the payload out."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    name = "" if page_id is None else page_id
    block = http if refers_to is not None else http + payload
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{name}>",
        f"WARC-Date: {date}",
        *([f"WARC-Target-URI: {_header(url)}"] if url is not None else []),
        f"WARC-Payload-Digest: sha1:{digest}",
        f"WARC-Block-Digest: sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}",
        *([f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_PROFILE}"] if refers_to is not None else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _gzip(data: bytes) -> bytes:
    """A gzip member without a time stamp, so equal records give equal bytes."""
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


class _File:
    """An archive being written under a name of this attempt's own."""

    def __init__(self, store: fs.FileSystem, folder: str, name: str) -> None:
        self.store, self.folder, self.name = store, folder, name
        self.temporary = f"{folder}/_temporary/{name}.{uuid.uuid4().hex}"
        self.out = store.open_output_stream(self.temporary, compression=None)
        self.records, self.bytes, self.sha = 0, 0, hashlib.sha256()

    def add(self, member: bytes) -> None:
        self.out.write(member)
        self.sha.update(member)
        self.records += 1
        self.bytes += len(member)

    def finish(self) -> tuple[str, int, int, str]:
        self.out.close()
        self.store.move(self.temporary, f"{self.folder}/{self.name}")
        return self.name, self.records, self.bytes, self.sha.hexdigest()


def _references(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``page_id``, ``digest`` and ``refers_to``, the smallest page_id with the same payload, for pages that aren't it."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.where(F.octet_length(payload) >= least_bytes).select("page_id", F.sha1(payload).alias("digest"))
    repeated = rows.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1 and refers_to is not null")
    return rows.join(repeated.drop("n"), "digest").where("not page_id <=> refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, roll_bytes: int = ROLL_BYTES, least_bytes: int = 0, date: str = DATE) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) under ``folder``; returns the files.

    Records lie in order of page_id, nulls first, over all files. A file ends once it has
    ``roll_bytes`` compressed bytes. Null html is an empty payload. Of equal payloads of at
    least ``least_bytes`` bytes, the one with the smallest page_id is written whole and the
    others refer to it. ``folder`` is a path or address that pyarrow can open on every
    executor. Other columns are ignored. An empty table gives no file.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    # References travel as rows of their own just before their page, so pages are shuffled once.
    marked = rows.withColumn("digest", F.lit(None).cast("string")).withColumn("refers_to", F.lit(None).cast("long"))
    marked = marked.unionByName(_references(rows, least_bytes), allowMissingColumns=True)
    ordered = marked.repartitionByRange("page_id").sortWithinPartitions("page_id", F.col("digest").desc(), "url", "html")
    store, path = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
    store.create_dir(f"{path}/_temporary", recursive=True)

    def written(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, roll, file, done = TaskContext.get().partitionId(), 0, None, []
        page, references = None, {}
        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.page_id != page:
                    page, references = row.page_id, {}
                if row.digest is not None:
                    references[row.digest] = int(row.refers_to)
                    continue
                if file is None:
                    file = _File(store, path, f"part-{part:06d}-{roll:06d}.warc.gz")
                payload = (row.html or "").encode()
                refers_to = references.get(hashlib.sha1(payload).hexdigest()) if references else None
                file.add(_gzip(record(None if page is None else int(page), row.url, payload, refers_to, date)))
                if file.bytes >= roll_bytes:
                    done.append(file.finish())
                    file, roll = None, roll + 1
        if file:
            done.append(file.finish())
        yield pd.DataFrame(done, columns=["file", "records", "bytes", "sha256"])

    # Ids beyond 2^53 would lose digits as pandas floats, which nulls turn integers into.
    exact = ordered.withColumns({c: F.col(c).cast("string") for c in ("page_id", "refers_to")})
    exact.mapInPandas(written, _FILES).write.parquet(f"{folder}/_files")
    return spark.read.parquet(f"{folder}/_files")


def _members(store: fs.FileSystem, path: str) -> Iterator[bytes]:
    """The gzip members of a file, one at a time."""
    with store.open_input_stream(path, compression=None) as stream:
        unpacker, parts = zlib.decompressobj(31), []
        while data := stream.read(1 << 20):
            while data:
                parts.append(unpacker.decompress(data))
                data = unpacker.unused_data
                if unpacker.eof:
                    yield b"".join(parts)
                    unpacker, parts = zlib.decompressobj(31), []
    if any(parts):
        raise ValueError(f"{path} ends within a record")


def parse(member: bytes) -> tuple:
    """page_id, url, record_type, payload_digest, payload_bytes, refers_to and payload of a record."""
    head, _, block = member.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = block[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    kind = fields["WARC-Type"]
    if kind == "response" and (len(payload) != length or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} doesn't match its headers")
    page, refers = (re.sub(r"^<urn:page:|>$", "", fields.get(k, "")) for k in ("WARC-Record-ID", "WARC-Refers-To"))
    return page or None, fields.get("WARC-Target-URI"), kind, digest, length, refers or None, payload.decode() if kind == "response" else None


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """A row per record of the committed files, payloads checked against their digests.

    A revisit's payload is null; its digest and byte count are those of the full payload.
    """
    files = spark.read.parquet(f"{folder}/_files")
    names = ["page_id", "url", "record_type", "payload_digest", "payload_bytes", "refers_to", "payload"]

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
        for batch in batches:
            for name in batch["file"]:
                found = []
                for member in _members(store, f"{path}/{name}"):
                    found.append(parse(member))
                    if len(found) == 500:
                        yield pd.DataFrame(found, columns=names)
                        found = []
                yield pd.DataFrame(found, columns=names)

    text = _READ.replace("page_id long", "page_id string").replace("refers_to long", "refers_to string")
    read = files.select("file").repartition(max(1, files.count())).mapInPandas(rows, text)
    return read.withColumns({c: F.col(c).cast("long") for c in ("page_id", "refers_to")})


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, then report each record as the archives state it."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    archives = new_run_folder(spark, "warc")
    write_archives(pages, archives)
    return read_archives(spark, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
