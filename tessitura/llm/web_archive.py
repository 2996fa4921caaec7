"""Web archives (WARC) with a two-level index of captures.

Records are compressed one by one, so that each can be read alone.  The index lists the captures by
URL key (host parts reversed) in compressed blocks; each index file ends with a directory of its blocks' first
keys.  A look-up searches the directory, reads one block or a few, and then only the records found.
"""

from __future__ import annotations

import gzip
import json
import re
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessitura.llm.scratch import Scratch

#: Payloads of fewer bytes are always stored again.
LEAST_REVISIT_BYTES = 100
BLOCK_CAPTURES = 300
INDEX_FILES = 64
CAPTURES = "url_key string, page_id long, file string, offset long, length long"
RECORDS = "url string, page_id long, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def url_key(url: str | None) -> str:
    """``http://www.Example.com:80/A?b#c`` gives ``com,example)/a?b``; a null or unreadable URL stays recognisable."""
    try:
        parts = urlsplit((url or "").strip())
        host, port = (parts.hostname or "").removeprefix("www."), parts.port
    except ValueError:
        return f"-{url}"
    if not host:
        return f"-{url or ''}"
    port = f":{port}" if port and port not in (80, 443) else ""
    return f"{','.join(reversed(host.split('.')))}{port}){parts.path.lower() or '/'}{'?' + parts.query.lower() if parts.query else ''}"


def _store(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^(/|file:/+)", "file:///", path))


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One compressed record; a revisit holds the headers of the answer but not its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
            "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response"]
    if url is not None:
        head.append(f"WARC-Target-URI: {json.dumps(url)[1:-1]}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return gzip.compress("\r\n".join([*head, f"Content-Length: {len(body)}", "", ""]).encode() + body + b"\r\n\r\n", 6, mtime=0)


def read_record(data: bytes) -> tuple:
    """The fields of RECORDS from one compressed record."""
    head, _, body = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = body[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(n) if (n := fields.get(name, "")[10:-1]) else None
    url = fields.get("WARC-Target-URI")
    return (None if url is None else json.loads(f'"{url}"'), page("WARC-Record-ID"), fields["WARC-Type"], page("WARC-Refers-To"),
            fields["WARC-Payload-Digest"].removeprefix("sha256:"), int(http.rpartition(b"Content-Length: ")[2]), payload if fields["WARC-Type"] == "response" else None)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes a record for each row of page_id, url and html, and returns the captures (see CAPTURES).

    Of equal payloads of 100 bytes or more, that of the smallest page_id is stored and the others
    refer to it.  Null html is an empty payload.  Every task writes a new file, so that one that
    runs again does no harm; save the result and use only that.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    large = F.octet_length("payload") >= LEAST_REVISIT_BYTES
    firsts = (rows.where(large).groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1"))
    linked = rows.join(firsts, "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(F.col("first_id") != F.coalesce("page_id", F.lit(-1)), F.col("first_id")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(f"{folder}/{uuid.uuid4().hex}.warc.gz")
        offset, out = 0, None
        for batch in batches:
            if out is None:
                store.create_dir(path.rpartition("/")[0], recursive=True)
                out = store.open_output_stream(path, compression=None)
            captures = []
            for row in batch.to_pylist():
                data = _record(row["page_id"], row["url"], row["payload"], row["digest"], row["refers_to"])
                out.write(data)
                captures.append((url_key(row["url"]), row["page_id"], path, offset, len(data)))
                offset += len(data)
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*captures), (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()))]
                if captures else [pa.array([], t) for t in (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64())],
                ["url_key", "page_id", "file", "offset", "length"])
        if out is not None:
            out.close()

    return linked.mapInArrow(write, CAPTURES)


def write_index(captures: DataFrame, folder: str, files: int = INDEX_FILES) -> DataFrame:
    """Writes the captures, sorted, to index files; returns file, first and last key, and place of the directory.

    Captures of one URL may go to several files, so that no task gets all of a common one.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(f"{folder}/{uuid.uuid4().hex}.index.gz")
        directory, block, out, offset, last = [], [], None, 0, ""

        def flush() -> None:
            nonlocal offset
            data = gzip.compress("\n".join(map(json.dumps, block)).encode(), 6, mtime=0)
            out.write(data)
            directory.append((block[0][0], offset, len(data)))
            offset += len(data)
            block.clear()

        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if out is None:
                    store.create_dir(path.rpartition("/")[0], recursive=True)
                    out = store.open_output_stream(path, compression=None)
                block.append(row)
                last = row[0]
                if len(block) == BLOCK_CAPTURES:
                    flush()
        if out is not None:
            if block:
                flush()
            data = gzip.compress(json.dumps(directory).encode(), 6, mtime=0)
            out.write(data)
            out.close()
            yield pa.RecordBatch.from_pylist([{"file": path, "first": directory[0][0], "last": last, "offset": offset, "length": len(data)}])

    ordered = captures.repartitionByRange(files, "url_key", "file", "offset").sortWithinPartitions("url_key", "file", "offset")
    return ordered.mapInArrow(write, "file string, first string, last string, offset long, length long")


def look_up(urls: DataFrame, index: DataFrame, store_uri: str) -> DataFrame:
    """All records (see RECORDS) of the URLs in column ``url``; each different key is looked up once.

    ``index`` is the result of write_index, one row per index file, which is all that the driver
    reads.  ``store_uri`` is any path in the store that holds the files.
    """
    shards = sorted((r.first, r.last, r.file, r.offset, r.length) for r in index.collect())

    @F.pandas_udf("struct<key string, shards array<int>>")
    def routed(batch):
        import pandas as pd

        firsts, lasts = [s[0] for s in shards], [s[1] for s in shards]
        keys = [url_key(url) for url in batch]
        return pd.DataFrame({"key": keys, "shards": [list(range(bisect_left(lasts, k), bisect_right(firsts, k))) for k in keys]})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = _store(store_uri)
        schema = pa.schema([("url", pa.string()), ("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                            ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
        opened, index_file, directory, at, captures = None, None, [], None, []
        archives: dict = {}

        def part(file, offset: int, length: int) -> bytes:
            file.seek(offset)
            return file.read(length)

        def found(key: str) -> Iterator[list]:
            nonlocal at, captures
            starts = [entry[0] for entry in directory]
            for i in range(max(bisect_left(starts, key) - 1, 0), bisect_right(starts, key)):
                if at != i:
                    at, captures = i, [json.loads(line) for line in gzip.decompress(part(index_file, *directory[i][1:])).split(b"\n")]
                keys = [capture[0] for capture in captures]
                yield from captures[bisect_left(keys, key):bisect_right(keys, key)]

        records = []
        for batch in batches:
            for shard, key in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if shard != opened:
                    opened, at = shard, None
                    index_file = store.open_input_file(shards[shard][2])
                    directory = json.loads(gzip.decompress(part(index_file, *shards[shard][3:])))
                for _, _, file, offset, length in found(key):
                    if file not in archives:
                        if len(archives) >= 64:
                            archives.pop(next(iter(archives))).close()
                        archives[file] = store.open_input_file(file)
                    records.append(read_record(part(archives[file], offset, length)))
                    if len(records) == 500:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*records), schema)], schema=schema)
                        records = []
        if records:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*records), schema)], schema=schema)

    asked = urls.select(routed("url").alias("r")).select(F.explode("r.shards").alias("shard"), "r.key").distinct()
    return asked.repartition("shard").sortWithinPartitions("shard", "key").mapInArrow(read, RECORDS)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to archives, looks all their URLs up in the index, and tells what was read."""
    scratch = Scratch(spark)
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    captures = scratch.save(write_archives(pages, f"{scratch.folder}/archives"))
    index = scratch.save(write_index(captures, f"{scratch.folder}/archives"))
    records = look_up(pages.select("url"), index, scratch.folder)
    digest = F.when(F.col("payload").isNull(), F.col("payload_digest")).otherwise(F.sha2("payload", 256))
    return records.select("page_id", F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
                          digest.alias("payload_digest"), "record_type", "refers_to", "url")
