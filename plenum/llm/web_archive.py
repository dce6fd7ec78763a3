"""Crawled pages as WARC archives: sorted, split by compressed size, with equal payloads stored once.

Pages are cut at the same keys in every run and written in page_id order, one
gzip member per record, so equal tables give equal archives.  A file is written
under a temporary name and renamed when complete; the manifest lists the files
that belong to the archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.skew import join_lookup
from .key_order import in_key_order
from .storage import file_system, fresh_folder, publish, stored

#: A new file begins once one has this many compressed bytes.
FILE_BYTES = 1 << 28
COMPRESSION = 4
CAPTURE_DATE = "1970-01-01T00:00:00Z"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "part int, number int, path string, records bigint, bytes bigint"
RECORD = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"


def sha1_label(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _address(page_id: int | None, url: str | None) -> str:
    return "".join(f"%{ord(c):02X}" if c <= " " or c == "\x7f" else c for c in url or "") or f"urn:page:{page_id}"


def _record_id(page_id: int | None, revisit: bool, address: str, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {revisit} {address} {digest}')}>"


def warc_record(page_id: int | None, url: str | None, payload: bytes, original: tuple[int | None, str | None] | None = None) -> bytes:
    """One record as a gzip member.

    With ``original``, the page_id and url of the response that has the same
    payload, it is a revisit: it holds the reply's header but not its payload,
    and names that response in the standard fields.
    """
    revisit = original is not None
    reply = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = reply if revisit else reply + payload
    digest = sha1_label(payload)
    address = _address(page_id, url)
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(page_id, revisit, address, digest),
        "WARC-Date": CAPTURE_DATE,
        "WARC-Target-URI": address,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{sha1_label(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
        "Page-ID": page_id,
    }
    if revisit:
        fields |= {
            "WARC-Profile": SAME_PAYLOAD,
            "WARC-Refers-To": _record_id(original[0], False, _address(*original), digest),
            "WARC-Refers-To-Target-URI": _address(*original),
            "WARC-Refers-To-Date": CAPTURE_DATE,
            "Refers-To-Page-ID": original[0],
        }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    member = zlib.compressobj(COMPRESSION, zlib.DEFLATED, 31)
    return member.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n") + member.flush()


def read_records(stream) -> Iterator[tuple[int | None, int, str, str, int | None]]:
    """(page_id, payload bytes, payload digest, record type, refers_to) of each record; stored payloads are checked."""
    with gzip.GzipFile(fileobj=stream) as archive:
        while archive.readline():
            fields = _fields(archive)
            block = archive.read(int(fields["content-length"]))
            archive.read(4)
            head, _, payload = block.partition(b"\r\n\r\n")
            digest = fields["warc-payload-digest"].removeprefix("sha1:")
            stated = next(int(x[15:]) for x in head.split(b"\r\n") if x.lower().startswith(b"content-length:"))
            kind = fields["warc-type"]
            if kind == "response" and (len(payload), sha1_label(payload)) != (stated, digest):
                raise ValueError(f"damaged record for page {fields.get('page-id')}")
            page_id, refers_to = (int(fields[n]) if n in fields else None for n in ("page-id", "refers-to-page-id"))
            yield page_id, stated, digest, kind, refers_to


def _fields(archive: gzip.GzipFile) -> dict[str, str]:
    lines = iter(archive.readline, b"\r\n")
    split = (line.decode().rstrip("\r\n").partition(": ") for line in lines)
    return {name.lower(): value for name, _, value in split}


def _shared_payloads(pages: DataFrame, least_bytes: int) -> DataFrame:
    """page_id, digest and original of pages whose payload, of at least so many bytes, others share.

    The original is the page with the largest page_id, with the first url of its rows.
    """
    shared = pages.where(F.octet_length(F.coalesce("html", F.lit(""))) >= least_bytes).select("page_id", "url", "digest")
    url = F.min(F.struct(F.col("url").isNotNull().alias("known"), "url"))["url"]
    own = stored(shared.groupBy("digest", "page_id").agg(url.alias("url"), F.count(F.lit(1)).alias("rows")), "digests")
    groups = own.groupBy("digest").agg(F.max(F.struct("page_id", "url")).alias("original"), F.sum("rows").alias("rows"))
    return join_lookup(own.select("page_id", "digest"), groups.where("rows > 1").drop("rows"), "digest")


def write_archive(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write one record per row of ``pages`` (page_id, url, html) and return the manifest.

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    largest page_id is a response and the others revisit it; of its repeated
    rows, one is the response.  NULL html is an empty payload; rows without a
    page_id come first, and refer to each other only if no page with an id
    shares their payload.  The note on a shared payload is sorted right before
    the page's rows that have it, so pages are shuffled once.  Without pages
    the archive has no files, and a page of any length is one record.
    """
    rows = pages.select("page_id", "url", "html", F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("digest"))
    notes = _shared_payloads(rows, least_bytes).withColumn("kind", F.lit(0))
    rows = notes.unionByName(rows.withColumn("kind", F.lit(1)), allowMissingColumns=True)
    rows = in_key_order(rows, "page_id", "digest", "kind", "url", "html")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = file_system(folder)
        files.create_dir(root, recursive=True)
        out = None
        part = number = records = size = 0
        temporary, payload_of, original, written = "", None, None, False

        def finish() -> pa.RecordBatch:
            out.close()
            path = f"{root}/pages-{part:05d}-{number:05d}.warc.gz"
            publish(files, temporary, path)
            values = [pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([path]), pa.array([records]), pa.array([size])]
            return pa.RecordBatch.from_arrays(values, names=["part", "number", "path", "records", "bytes"])

        for batch in batches:
            for at in range(batch.num_rows):
                row = {name: batch.column(name)[at].as_py() for name in batch.schema.names}
                if payload_of != (own := (row["page_id"], row["digest"])):
                    payload_of, original, written = own, None, False
                if row["kind"] == 0:
                    original = row["original"]
                    continue
                if out and (row["part"] != part or size >= FILE_BYTES):
                    yield finish()
                    out, number = None, number + 1
                if not out:
                    number = number if row["part"] == part else 0
                    part, records, size, temporary = row["part"], 0, 0, f"{root}/.writing-{uuid.uuid4().hex}"
                    out = files.open_output_stream(temporary, compression=None)
                revisit = original is not None and (written or original["page_id"] != row["page_id"])
                written = True
                named = (original["page_id"], original["url"]) if revisit else None
                record = warc_record(row["page_id"], row["url"], (row["html"] or "").encode(), named)
                out.write(record)
                records, size = records + 1, size + len(record)
        if out:
            yield finish()

    manifest = f"{folder}/manifest"
    rows.mapInArrow(write, MANIFEST).write.parquet(manifest)
    return pages.sparkSession.read.schema(MANIFEST).parquet(manifest)


def read_archive(manifest: DataFrame, folder: str) -> DataFrame:
    """page_id, payload_bytes, payload_digest, record_type and refers_to of every record, one task per file."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = file_system(folder)
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        names = [field.split()[0] for field in RECORD.split(", ")]
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with files.open_input_stream(path, compression=None) as stream:
                    columns = list(zip(*read_records(stream)))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    listed = manifest.select("path").orderBy("path").collect()
    numbered = [(i, row["path"]) for i, row in enumerate(listed)]
    table = manifest.sparkSession.createDataFrame(numbered, "task int, path string")
    return table.repartitionById(max(1, len(listed)), F.col("task")).mapInArrow(read, RECORD)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write the pages to a new archive in the shared folder and return what it holds per record."""
    folder = fresh_folder(pages.sparkSession, "web-archive")
    return read_archive(write_archive(pages, folder), folder)
