"""Write pages as sharded WARC archives, the same bytes on every run, and read them back."""

from __future__ import annotations

import base64
import hashlib
import math
import uuid
import zlib
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.session import cut_lineage, run_folder

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "file string, records long, bytes long, sha256 string"


def record_id(page_id) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id, url, html: str, refers_to, date: str) -> bytes:
    """One gzip member with a whole record; a revisit has the headers of its payload but not the payload."""
    payload = html.encode()
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    target = quote(url, safe="%/:?#[]@!$&'()*+,;=~") if url else f"urn:page:{page_id}"
    headers = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": record_id(page_id), "WARC-Date": date,
               "WARC-Target-URI": target, "WARC-Payload-Digest": f"sha1:{digest_of(payload)}",
               "WARC-Block-Digest": f"sha1:{digest_of(block)}", "Content-Type": "application/http;msgtype=response",
               "X-Page-Id": "" if page_id is None else page_id}
    if revisit:
        headers |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": record_id(refers_to), "X-Refers-To-Page-Id": refers_to}
    headers["Content-Length"] = len(block)
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def records_in(stream):
    """Headers and block of every record of an open archive, read member by member."""
    data = b""
    while True:
        opened, parts = zlib.decompressobj(31), []
        while not opened.eof:
            data = data or stream.read(1 << 20)
            if not data:
                if parts:
                    raise ValueError("archive ends inside a record")
                return
            parts.append(opened.decompress(data))
            data = opened.unused_data
        head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield headers, rest[:int(headers["Content-Length"])]


def with_first_copies(pages: DataFrame, folder: str) -> DataFrame:
    """Add refers_to: the smallest page_id with an equal payload, where that is another page.

    The table of repeated payloads is stored in ``folder``, so that its size is known when the join is planned.
    """
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("sha", F.sha2("html", 256))
    firsts = rows.groupBy("sha").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    firsts.write.parquet(f"{folder}/repeated")
    firsts = pages.sparkSession.read.schema("sha string, first long").parquet(f"{folder}/repeated")
    other = ~F.col("page_id").eqNullSafe(F.col("first"))
    return rows.join(firsts, "sha", "left").withColumn("refers_to", F.when(other, F.col("first"))).drop("first")


def shard_bounds(pages: DataFrame, shard_bytes: int) -> list[int]:
    """Upper page_ids of all shards but the last, from exact quantiles of a hash-chosen sample of 100,000 ids at most."""
    total = pages.agg(F.count("page_id").alias("n"), F.sum(F.octet_length("html")).alias("size")).first()
    shards = math.ceil((total["size"] or 0) / shard_bytes)
    if shards < 2 or not total["n"]:
        return []
    every = math.ceil(total["n"] / 50_000)
    cuts = F.percentile("page_id", F.array(*[F.lit(i / shards) for i in range(1, shards)]))
    found = pages.where(F.pmod(F.xxhash64("page_id"), F.lit(every)) == 0).agg(cuts.alias("cuts")).first()["cuts"]
    return sorted({math.floor(x) for x in found or []})


def write_archives(pages: DataFrame, folder: str, shard_bytes: int = 64 << 20, file_bytes: int = 32 << 20,
                   date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write one record per row of ``pages`` (page_id, url, html) and return the manifest of finished files.

    Rows are cut into ranges of page_id, sorted, and written to files that roll over at ``file_bytes`` compressed bytes.
    Bounds, order, headers and compression depend on the rows alone, so a rerun gives the same files.  A file is
    written under a temporary name and renamed when complete, so a repeated task replaces a file with its equal;
    readers open only what the manifest, stored last, lists.  Of equal payloads the one with the smallest page_id is
    stored and the others are revisit records.  A null html is an empty payload.
    """
    bounds = shard_bounds(pages, shard_bytes)
    shard = F.size(F.filter(F.array(*[F.lit(b) for b in bounds]), lambda b: b < F.col("page_id"))) if bounds else F.lit(0)
    rows = with_first_copies(pages, folder).withColumn("shard", F.when(F.col("page_id").isNull(), 0).otherwise(shard))
    placed = (rows.repartition(4 * len(bounds) + 4, "shard").sortWithinPartitions("shard", "page_id", "url", "sha")
              .select("shard", "page_id", "url", "html", "refers_to"))

    def write(batches):
        files, root = pafs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        out, done, shard, part = None, [], None, 0

        def close():
            out[0].close()
            name = f"part-{shard:05d}-{part:04d}.warc.gz"
            files.move(out[1], f"{root}/{name}")
            done.append((name, out[2], out[3], out[4].hexdigest()))

        for batch in batches:
            for row in batch.to_pylist():
                if out and (row["shard"] != shard or out[3] >= file_bytes):
                    close()
                    out, part = None, part + 1
                if row["shard"] != shard:
                    shard, part = row["shard"], 0
                if not out:
                    temporary = f"{root}/.writing-{uuid.uuid4().hex}"
                    out = [files.open_output_stream(temporary, compression=None), temporary, 0, 0, hashlib.sha256()]
                data = record(row["page_id"], row["url"], row["html"], row["refers_to"], date)
                out[0].write(data)
                out[4].update(data)
                out[2], out[3] = out[2] + 1, out[3] + len(data)
        if out:
            close()
        columns = list(zip(*done)) or [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["file", "records", "bytes", "sha256"])

    types = [pa.string(), pa.int64(), pa.int64(), pa.string()]
    placed.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def read_archives(spark: SparkSession, folder: str, with_payload: bool = False) -> DataFrame:
    """One row per record of the archives that the manifest in ``folder`` lists; payloads are checked against their digests.

    ``with_payload`` adds the stored payload, null for revisits.
    """
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")

    def read(batches):
        files, root = pafs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows, held = [], 0
                with files.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    for headers, block in records_in(stream):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                        kind, page, other = headers["WARC-Type"], headers["X-Page-Id"], headers.get("X-Refers-To-Page-Id")
                        if kind == "response" and digest_of(payload) != digest:
                            raise ValueError(f"{name}: payload of page {page} doesn't match its digest")
                        size = int(http.rpartition(b"Content-Length: ")[2])
                        rows.append((int(page) if page else None, size, digest, kind, other and int(other))
                                    + ((payload if kind == "response" else None,) if with_payload else ()))
                        held += len(payload) if with_payload else 100
                        if held > 8 << 20:
                            yield table(rows)
                            rows, held = [], 0
                if rows:
                    yield table(rows)

    def table(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"] + ["payload"] * with_payload
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()] + [pa.binary()] * with_payload
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    listed = cut_lineage(manifest)
    return (listed.repartition(max(1, min(listed.count(), 10_000)), "file")
            .mapInArrow(read, schema + ", payload binary" * with_payload))


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` in a new folder of the session's shared storage and return what the archives hold."""
    folder = run_folder(pages.sparkSession, "warc_archive")
    write_archives(pages, folder)
    return read_archives(pages.sparkSession, folder)
