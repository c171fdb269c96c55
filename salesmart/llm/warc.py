"""Write pages as WARC archives with an index, and read selected records back by byte range.

Each task writes its pages to archives of its own, one gzip member per record, and returns an index
row for each record: file, offset, length, URL and payload digest.  The index is stored first; only
archives that it names count, so the files of a lost or repeated task do no harm.  A reader sorts
the index rows it wants by file and offset and joins ranges that lie close together into one read.
"""

from __future__ import annotations

import gzip
import uuid
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import look_up, table
from salesmart.operators.materialize import materialize, scratch_root

#: Payloads from this size on are stored once; equal ones refer to the first.
REVISIT_BYTES = 100
#: An archive is closed after so many bytes.
ARCHIVE_BYTES = 256 << 20
#: Ranges with a smaller gap are read together, up to so many bytes at once.
GAP_BYTES, READ_BYTES = 64 << 10, 8 << 20
#: Bytes of records that a task reads, and the most tasks that they are dealt over.
TASK_BYTES, MOST_TASKS = 16 << 20, 20_000

INDEX = "file string, offset long, length long, url string, digest string, page_id long, record_type string"
RECORD = ("page_id long, url string, record_type string, refers_to long, payload_digest string, "
          "payload_bytes long, payload binary")


def _header(lines: dict[str, object]) -> bytes:
    return "".join(f"{k}: {v}\r\n" for k, v in lines.items() if v is not None).encode() + b"\r\n"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that refers to the page that has it."""
    revisit = refers_to is not None
    http = b"HTTP/1.1 200 OK\r\n" + _header({"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http if revisit else http + payload
    clean = None if url is None else "".join(c if c >= " " else f"%{ord(c):02X}" for c in url)
    return b"WARC/1.1\r\n" + _header({
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date, "WARC-Target-URI": clean, "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit else None,
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}) + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple:
    """The fields of RECORD from one uncompressed WARC record."""
    def fields(block: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in block.decode().split("\r\n")[1:])

    head, _, rest = data.partition(b"\r\n\r\n")
    warc = fields(head)
    http, _, payload = rest[:int(warc["Content-Length"])].partition(b"\r\n\r\n")
    page, first = (None if name in (None, "None") else int(name) for name in (
        (warc.get(k) or "").removeprefix("<urn:page:").removesuffix(">") or None for k in ("WARC-Record-ID", "WARC-Refers-To")))
    revisit = warc["WARC-Type"] == "revisit"
    return (page, warc.get("WARC-Target-URI"), warc["WARC-Type"], first, warc["WARC-Payload-Digest"].removeprefix("sha256:"),
            int(fields(http)["Content-Length"]), None if revisit else payload)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


INDEX_ARROW = pa.schema([(n, {"long": pa.int64(), "string": pa.string()}[t]) for n, t in (f.split() for f in INDEX.split(", "))])
RECORD_ARROW = pa.schema([(n, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[t])
                          for n, t in (f.split() for f in RECORD.split(", "))])


def _write(folder: str, date: str):
    def run(batches):
        store, root = fs.FileSystem.from_uri(folder)
        out, name, at = None, None, 0
        for batch in batches:
            rows = []
            for page, url, html, digest, first in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None or at >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                data = gzip.compress(record(page, url, (html or "").encode(), digest, first, date), 5, mtime=0)
                out.write(data)
                rows.append((name, at, len(data), url, digest, page, "response" if first is None else "revisit"))
                at += len(data)
            yield _batch(rows, INDEX_ARROW)
        if out is not None:
            out.close()
    return run


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html") -> DataFrame:
    """Write one WARC record per page below `folder` (a new folder) and return the stored index.

    Of pages with equal payloads of REVISIT_BYTES or more, the one with the smallest id keeps the
    payload and the others become revisit records.  A null html is an empty payload.  A null URL
    has no target header.  Rows that repeat the smallest id are each stored in full; pages with a
    null id are stored, and revisit an equal page that has an id.  An empty table gives an empty
    index.  Only the named columns are read.
    """
    spark = pages.sparkSession
    html = F.coalesce(F.col(html_col), F.lit(""))
    pages = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), html.alias("html"),
                         F.sha2(html.cast("binary"), 256).alias("digest"))
    firsts = materialize(pages.where(F.octet_length("html") >= REVISIT_BYTES).groupBy("digest")
                         .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    ready = look_up(pages, firsts, "digest").select(
        "page_id", "url", "html", "digest", F.expr("if(first <=> page_id, null, first)").alias("first"))
    store, root = fs.FileSystem.from_uri(_uri(f"{folder}/archives"))
    store.create_dir(root, recursive=True)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    ready.mapInArrow(_write(_uri(f"{folder}/archives"), date), INDEX).write.mode("errorifexists").parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def _uri(path: str) -> str:
    """A plain path as a file URI; "file:/x", as Spark writes it, as "file:///x"."""
    if path.startswith("file:/") and not path.startswith("file://"):
        return "file://" + path[5:]
    return path if "://" in path else f"file://{path}"


def _read(folder: str):
    def run(batches):
        store, root = fs.FileSystem.from_uri(folder)
        name, source = None, None
        for batch in batches:
            ranges = list(zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True))
            start = 0
            while start < len(ranges):
                file, first, length = ranges[start]
                end, stop = first + length, start + 1
                while (stop < len(ranges) and ranges[stop][0] == file and ranges[stop][1] - end <= GAP_BYTES
                       and ranges[stop][1] + ranges[stop][2] - first <= READ_BYTES):
                    end = max(end, ranges[stop][1] + ranges[stop][2])
                    stop += 1
                if file != name:
                    name, source = file, store.open_input_file(f"{root}/{file}")
                data = source.read_at(end - first, first)
                yield _batch([parse_record(gzip.decompress(data[at - first:at - first + n]))
                              for _, at, n in ranges[start:stop]], RECORD_ARROW)
                start = stop
    return run


def read_records(index: DataFrame, folder: str, task_bytes: int = TASK_BYTES) -> DataFrame:
    """The records that `index` (any selection of its rows) names, with the columns of RECORD.

    The number of reading tasks follows from the length of the records, not from that of the index.
    A revisit record has no payload; its digest and size are those of the page it refers to.
    """
    total = index.agg(F.sum("length")).first()[0] or 0
    tasks = min(MOST_TASKS, -(-total // task_bytes) or 1)
    return (index.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset")
            .sortWithinPartitions("file", "offset").mapInArrow(_read(_uri(f"{folder}/archives")), RECORD))


def page_archive(spark, sf_dir: str) -> DataFrame:
    """Archive all crawled pages, read every record back, and describe what each one holds."""
    folder = f"{scratch_root(spark)}/warc/{uuid.uuid4().hex}"
    found = read_records(write_archives(table(spark, sf_dir, "pages"), folder), folder)
    response = F.col("record_type") == "response"
    return found.select(
        "page_id", F.when(response, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(response, F.sha2("payload", 256)).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", "refers_to", "url")
