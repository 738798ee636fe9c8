"""WARC archives with a two-level capture index.

Pages are written as WARC records, each its own gzip member.  The index sorts
captures by URL key, with the host reversed so that a site's pages lie
together, into compressed blocks of lines; a sparse directory has the first
key of each block.  A lookup searches the directory by bisection, reads only
the blocks that may hold its keys, and then only the bytes of the records.

Files are reached through Arrow's file systems, so archives may lie on any
shared storage that Arrow can open.  A file's name is new for each attempt to
write it, and only finished attempts enter the index.
"""

from __future__ import annotations

import gzip
import json
import re
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.workspace import new_work_dir
from .corpus import read_corpus

# Payloads from this many bytes on are stored once; later captures refer to the first.
REVISIT_BYTES = 100
# Captures in a compressed block of the index.
BLOCK_LINES = 3000

_LINE = "urlkey string, page_id long, file string, offset long, length long"
_DIRECTORY = "shard string, first string, last string, offset long, length long"
_RECORD = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"


def url_key(url: str | None) -> str:
    """The sort key of a URL: reversed host, then path; scheme, port and fragment are dropped."""
    rest = (url or "").partition("#")[0].partition("://")
    host, path = re.match(r"([^/?]*)(.*)", rest[2] or rest[0], re.DOTALL).groups()
    name = host.rpartition("@")[2].partition(":")[0].lower()
    return ",".join(reversed(name.split("."))) + ")" + (path or "/") if url else ""


def open_storage(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a folder or file, and its path there."""
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def _field(value: object) -> str:
    return re.sub(r"[\r\n]+", " ", str(value))


def _page_name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def record_bytes(row: dict, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit without."""
    revisit = row["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(row['payload'])}\r\n\r\n".encode()
    block = http if revisit else http + row["payload"]
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {_page_name(row['page_id'])}",
        f"WARC-Date: {date}",
        *([f"WARC-Target-URI: {_field(row['url'])}"] if row["url"] else []),
        f"WARC-Payload-Digest: sha256:{row['digest']}",
        *([f"WARC-Refers-To: {_page_name(row['refers_to'])}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"] if revisit else []),
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The fields of a WARC record; a revisit has no payload."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return {
        "page_id": _page_id(fields.get("WARC-Record-ID")),
        "url": fields.get("WARC-Target-URI"),
        "payload": payload if fields["WARC-Type"] == "response" else None,
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        "record_type": fields["WARC-Type"],
        "refers_to": _page_id(fields.get("WARC-Refers-To")),
    }


@dataclass
class Archive:
    """The capture index of an archive: one row per block, with the shard file that holds it."""

    directory: DataFrame


def _write_records(folder: str, date: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, path = open_storage(folder)
        name = f"{uuid.uuid4().hex}.warc.gz"
        with storage.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                lines = []
                for row in (r for i in range(0, batch.num_rows, 64) for r in batch.slice(i, 64).to_pylist()):
                    data, offset = gzip.compress(record_bytes(row, date), 3), out.tell()
                    out.write(data)
                    lines.append((url_key(row["url"]), row["page_id"], name, offset, len(data)))
                yield _batch(lines, _LINE)

    return run


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    columns = list(zip(*rows)) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields)], [name for name, _ in fields]
    )


def _write_index(folder: str, block_lines: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, path = open_storage(folder)
        name, out, lines = f"{uuid.uuid4().hex}.cdxj.gz", None, []

        def block() -> pa.RecordBatch:
            data, offset = gzip.compress("\n".join(map(json.dumps, lines)).encode()), out.tell()
            out.write(data)
            return _batch([(name, lines[0][0], lines[-1][0], offset, len(data))], _DIRECTORY)

        for batch in batches:
            out = out or storage.open_output_stream(f"{path}/{name}", compression=None)
            for line in zip(*(c.to_pylist() for c in batch.columns)):
                lines.append(line)
                if len(lines) == block_lines:
                    yield block()
                    lines = []
        if lines:
            yield block()
        if out:
            out.close()

    return run


def write_archive(pages: DataFrame, folder: str, block_lines: int = BLOCK_LINES) -> Archive:
    """Writes every page as a WARC record under ``folder`` and indexes the captures.

    The payload is the html in UTF-8; null counts as empty.  Of pages with
    equal payloads of at least REVISIT_BYTES, the one with the smallest
    ``page_id`` is a response and the others are revisits that refer to it.
    Pages with a null or malformed URL are kept under a key of their own;
    rows that repeat a ``page_id`` give a record each.  Other columns are
    ignored.
    """
    storage, path = open_storage(folder)
    storage.create_dir(path, recursive=True)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    payloads = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    large = payloads.where(F.octet_length("payload") >= REVISIT_BYTES)
    firsts = large.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
    # Written out, so that the join can split a payload that very many pages share.
    firsts = firsts.where("n > 1").select("digest", "first").checkpoint()
    records = payloads.join(firsts, "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to")
    )
    captures = records.mapInArrow(_write_records(folder, date), _LINE).checkpoint()
    ordered = captures.repartitionByRange("urlkey", "page_id").sortWithinPartitions("urlkey", "page_id")
    return Archive(ordered.mapInArrow(_write_index(folder, block_lines), _DIRECTORY).checkpoint())


def _place(shards: list[tuple[str, str, str]]) -> Callable:
    """Sends each key to the shards whose range of keys holds it."""
    firsts, lasts = [s[1] for s in shards], [s[2] for s in shards]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = sorted(set(map(url_key, batch.column("url").to_pylist())))
            yield _batch(
                [(shards[i][0], key) for key in keys for i in range(bisect_left(lasts, key), bisect_right(firsts, key))],
                "shard string, urlkey string",
            )

    return run


def _search(folder: str) -> Callable:
    """The captures of the wanted keys in one shard."""

    def run(wanted: pa.Table, directory: pa.Table) -> pa.Table:
        found = []
        if wanted.num_rows and directory.num_rows:
            blocks = sorted(zip(*(directory.column(c).to_pylist() for c in ("first", "last", "offset", "length"))))
            firsts, lasts = [b[0] for b in blocks], sorted(b[1] for b in blocks)
            keys = set(wanted.column("urlkey").to_pylist())
            needed = {i for key in keys for i in range(bisect_left(lasts, key), bisect_right(firsts, key))}
            storage, path = open_storage(folder)
            with storage.open_input_file(f"{path}/{directory.column('shard')[0].as_py()}") as file:
                for i in sorted(needed):
                    lines = gzip.decompress(file.read_at(blocks[i][3], blocks[i][2])).decode().split("\n")
                    found += [tuple(x) for x in map(json.loads, lines) if x[0] in keys]
        return pa.Table.from_batches([_batch(found, _LINE)])

    return run


def find_captures(archive: Archive, folder: str, urls: DataFrame) -> DataFrame:
    """Where the captures of the given URLs lie: urlkey, page_id, file, offset, length.

    ``urls`` has a column ``url``; URLs asked for repeatedly are looked up
    once.  The driver learns only the first and last key of each shard, of
    which there are as many as the index had partitions.
    """
    ranges = archive.directory.groupBy("shard").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    shards = sorted(((r["shard"], r["first"], r["last"]) for r in ranges.collect()), key=lambda s: (s[1], s[2]))
    wanted = urls.select("url").mapInArrow(_place(shards), "shard string, urlkey string").distinct()
    return wanted.groupBy("shard").cogroup(archive.directory.groupBy("shard")).applyInArrow(_search(folder), _LINE)


def _read(folder: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, path = open_storage(folder)
        name, file = None, None
        for batch in batches:
            places = list(zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))))
            for at in range(0, len(places), 256):
                records = []
                for wanted, offset, length in places[at : at + 256]:
                    if wanted != name:
                        name, file = wanted, storage.open_input_file(f"{path}/{wanted}")
                    records.append(tuple(parse_record(gzip.decompress(file.read_at(length, offset))).values()))
                yield _batch(records, _RECORD)

    return run


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """The WARC records at the given places, read in the order in which they lie."""
    # A fixed number of partitions: the rows are small, but the records behind them are not.
    tasks = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = captures.repartition(tasks, "file", F.floor(F.col("offset") / (1 << 24))).sortWithinPartitions("file", "offset")
    return ordered.mapInArrow(_read(folder), _RECORD)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page, written to an archive, looked up by its URL and read back."""
    pages = read_corpus(spark, tables_dir, "pages")
    folder = new_work_dir(spark, "warc")
    archive = write_archive(pages, folder)
    records = read_records(find_captures(archive, folder, pages), folder)
    actual = F.when(F.col("record_type") == "response", F.sha2("payload", 256)).otherwise(F.col("payload_digest"))
    return records.select("page_id", "payload_bytes", actual.alias("payload_digest"), "record_type", "refers_to")
