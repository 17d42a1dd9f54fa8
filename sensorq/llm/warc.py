"""Web archives with a two-level capture index.

Pages become WARC records, each compressed on its own so that it can be read
alone. A page whose payload equals that of an earlier response becomes a revisit
record, which has the headers of the response but not its payload.

The capture index sorts records by their URL with the host reversed, so that a
site's pages lie together, and packs them into compressed blocks. Beside each
index file lies a sparse directory with the first key of every block, and the
first key of each file is known when the index is opened. A lookup searches
both by bisection, reads one block, and then exactly the bytes of the record.

Files go to a folder that all executors share. A task that runs again writes
new files, and only those of finished tasks are listed in the tables that this
module returns. Null HTML is an empty payload and a null URL an empty key.
"""

import base64
import gzip
import hashlib
import uuid
from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorq.llm.tables import stored
from sensorq.plans.joins import join_small
from sensorq.sources.workspace import local_path, scratch_dir

REVISIT_BYTES = 1000
FILE_BYTES = 1 << 30
BLOCK_CAPTURES = 500
#: Compressed records that one task reads back.
TASK_BYTES = 8 << 20
CAPTURE = "key string, page_id long, file string, offset long, length long"
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's address and the folder's path in it."""
    if folder.startswith("file:") or "://" not in folder:
        return fs.LocalFileSystem(), local_path(folder)
    return fs.FileSystem.from_uri(folder)


def url_key(url: str | None) -> str:
    """A URL with its host reversed, for sorting: com,example)/path?query."""
    try:
        parts = urlsplit((url or "").strip())
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:
        return quote(url or "", safe="/:?=&%")
    rest = quote(f"{parts.path or '/'}{'?' + parts.query if parts.query else ''}", safe="/:?=&%+,;@!$'()*~")
    return f"{host}){rest}" if host else quote(url or "", safe="/:?=&%")


def record_types(pages: DataFrame, least: int = REVISIT_BYTES) -> DataFrame:
    """page_id, url, html and refers_to: for a revisit, the largest page_id with the same payload."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    keyed = pages.select("page_id", "url", "html", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("bytes"))
    large = keyed.where(F.col("bytes") >= least)
    repeated = large.groupBy("digest", "bytes").agg(F.max("page_id").alias("first"), F.count("*").alias("pages"))
    repeated = stored(repeated.where("pages > 1").drop("pages"), "repeated-payloads")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to")
    return join_small(keyed, repeated, ["digest", "bytes"]).select("page_id", "url", "html", refers_to)


def warc_record(page_id, url, html, refers_to, date: str) -> bytes:
    """One WARC record: a response, or a revisit if refers_to is given."""
    payload = (html or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~' + chr(39))}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        headers += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(data: bytes) -> dict[str, str]:
    lines = data.decode().split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def parsed_record(data: bytes) -> tuple:
    """(page_id, payload bytes, SHA-1 of the payload, record type, refers_to) of a WARC record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    warc = _headers(head)
    http, _, payload = rest[: int(warc["content-length"])].partition(b"\r\n\r\n")
    number = lambda name: None if warc[name] == "<urn:page:None>" else int(warc[name][10:-1])
    page_id, size = number("warc-record-id"), int(_headers(http)["content-length"])
    stated = base64.b32decode(warc["warc-payload-digest"].removeprefix("sha1:")).hex()
    if warc["warc-type"] == "revisit":
        return page_id, size, stated, "revisit", number("warc-refers-to")
    found = hashlib.sha1(payload).hexdigest()
    if found != stated or size != len(payload):
        raise ValueError(f"damaged record of page {page_id}")
    return page_id, size, found, "response", None


def write_archives(pages: DataFrame, folder: str, date: str | None = None, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write a record for each page (page_id, url, html, refers_to) and return its capture: key, file and bytes."""
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        system, path = file_system(folder)
        system.create_dir(path, recursive=True)
        out, name = None, ""
        for batch in batches:
            captures = []
            for page in batch.to_pylist():
                if out is None or out.tell() >= file_bytes:
                    if out:
                        out.close()
                    name = f"pages-{uuid.uuid4().hex}.warc.gz"
                    out = system.open_output_stream(f"{path}/{name}", compression=None)
                record = gzip.compress(warc_record(**page, date=date), 6, mtime=0)
                captures.append((url_key(page["url"]), page["page_id"], name, out.tell(), len(record)))
                out.write(record)
            yield _batch(captures, CAPTURE)
        if out:
            out.close()

    return pages.select("page_id", "url", "html", "refers_to").mapInArrow(write, CAPTURE)


def _batch(rows: list[tuple], fields: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64()}
    named = [field.split() for field in fields.split(", ")]
    columns = list(zip(*rows, strict=True)) if rows else [()] * len(named)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, named, strict=True)], [n for n, _ in named])


def _place(key: str, page_id: int | None) -> tuple[str, int]:
    return key, -(1 << 63) if page_id is None else page_id


@dataclass(frozen=True)
class CaptureIndex:
    """Where an index lies, and the first key of each of its files, in order."""

    folder: str
    firsts: list[tuple[str, int]]
    files: list[str]


def write_index(captures: DataFrame, folder: str, block_captures: int = BLOCK_CAPTURES) -> CaptureIndex:
    """Sort captures into compressed blocks with a block directory for each file.

    Each task writes one file from its range of keys. What comes back to the
    driver is one row for each file.
    """

    def write(batches):
        system, path = file_system(folder)
        system.create_dir(path, recursive=True)
        name, directory, waiting = f"index-{uuid.uuid4().hex}", [], []
        with system.open_output_stream(f"{path}/{name}.gz", compression=None) as out:

            def flush(rows):
                lines = "".join("\t".join(map(str, row)) + "\n" for row in rows)
                block = gzip.compress(lines.encode(), 6, mtime=0)
                directory.append((*rows[0][:2], out.tell(), len(block)))
                out.write(block)

            for batch in batches:
                for row in batch.to_pylist():
                    waiting.append((*_place(row["key"], row["page_id"]), row["file"], row["offset"], row["length"]))
                while len(waiting) >= block_captures:
                    flush(waiting[:block_captures])
                    del waiting[:block_captures]
            if waiting:
                flush(waiting)
        if directory:
            with system.open_output_stream(f"{path}/{name}.directory", compression=None) as out:
                out.write("".join("\t".join(map(str, row)) + "\n" for row in directory).encode())
            yield _batch([(directory[0][0], directory[0][1], name)], "key string, page_id long, file string")

    ordered = captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    written = stored(ordered.mapInArrow(write, "key string, page_id long, file string"), "index-files")
    files = sorted((row.key, row.page_id, row.file) for row in written.collect())
    return CaptureIndex(folder, [row[:2] for row in files], [row[2] for row in files])


class IndexReader:
    """Finds captures by bisection; keeps the directory and the block it read last."""

    def __init__(self, index: CaptureIndex):
        self.index = index
        self.system, self.path = file_system(index.folder)
        self.directory: tuple = (None, [], [])
        self.block: tuple = (None, [])

    def _blocks(self, file: str) -> tuple[list, list]:
        if self.directory[0] != file:
            with self.system.open_input_stream(f"{self.path}/{file}.directory", compression=None) as source:
                rows = [line.split("\t") for line in source.read().decode().splitlines()]
            self.directory = file, [(r[0], int(r[1])) for r in rows], [(int(r[2]), int(r[3])) for r in rows]
        return self.directory[1:]

    def _captures(self, file: str, offset: int, length: int) -> list:
        if self.block[0] != (file, offset):
            with self.system.open_input_file(f"{self.path}/{file}.gz") as source:
                lines = gzip.decompress(source.read_at(length, offset)).decode().splitlines()
            rows = [line.split("\t") for line in lines]
            self.block = (file, offset), [(r[0], int(r[1]), r[2], int(r[3]), int(r[4])) for r in rows]
        return self.block[1]

    def find(self, key: str, page_id: int | None):
        """Yield (file, offset, length) of each capture of a page under a key."""
        wanted = _place(key, page_id)
        for f in range(max(0, bisect_left(self.index.firsts, wanted) - 1), bisect_right(self.index.firsts, wanted)):
            firsts, places = self._blocks(self.index.files[f])
            for b in range(max(0, bisect_left(firsts, wanted) - 1), bisect_right(firsts, wanted)):
                captures = self._captures(self.index.files[f], *places[b])
                at = bisect_left(captures, wanted)
                while at < len(captures) and captures[at][:2] == wanted:
                    yield captures[at][2:]
                    at += 1


def read_records(requests: DataFrame, index: CaptureIndex, archives: str, tasks: int = 1) -> DataFrame:
    """The archived records of requested pages (key, page_id), found through the index.

    Requests are small whatever their records hold, so the caller says over how
    many tasks the reading is spread.
    """

    def read(batches):
        reader = IndexReader(index)
        system, path = file_system(archives)
        opened: dict = {}
        for batch in batches:
            records = []
            for request in batch.to_pylist():
                for file, offset, length in reader.find(request["key"], request["page_id"]):
                    if file not in opened:
                        if len(opened) >= 64:
                            opened.pop(next(iter(opened))).close()
                        opened[file] = system.open_input_file(f"{path}/{file}")
                    records.append(parsed_record(gzip.decompress(opened[file].read_at(length, offset))))
            yield _batch(records, RECORD)

    ordered = requests.select("key", "page_id").distinct().repartitionByRange(tasks, "key", "page_id")
    return ordered.sortWithinPartitions("key", "page_id").mapInArrow(read, RECORD)


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archive all pages in a new folder under spark.checkpoint.dir, index them and read every record back."""
    spark = pages.sparkSession
    folder = scratch_dir(spark, "archives")
    captures = stored(write_archives(record_types(pages), folder), "captures")
    tasks = 1 + (captures.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES
    return read_records(captures, write_index(captures, f"{folder}/index"), folder, tasks)
