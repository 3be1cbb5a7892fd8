"""Write pages as WARC archives and read them back.

Pages are cut into shards at fixed page ids, sorted inside each shard and
written as gzip members, one per record. A file is closed once its compressed
size passes a limit. Every file is written under a temporary name, renamed
when complete and listed in a manifest; readers open only listed files. File
names, headers, digests and bytes follow from the pages and the settings
alone, so a task that runs again writes the same file again.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from bisect import bisect_right

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tripflow.llm.rows import flat_map, salted_join, stored, table, to_batch, utf8
from tripflow.workspace import new_folder

MANIFEST = "file string, records long, compressed_bytes long, first_page long, last_page long"
RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
#: Ids read to place the shard limits, and the most shards they can place.
SAMPLE_IDS, MOST_SHARDS = 100_000, 20_000


def _record(page_id, url, payload, digest, refers_to, date: str) -> bytes:
    """One WARC record as a gzip member; a revisit keeps the HTTP headers and leaves the payload out."""
    http = (
        f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    ).encode()
    block = http if refers_to is not None else http + payload
    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{page_id} {url} {digest}")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:uuid:{name}>",
        f"WARC-Date: {date}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
        f"WARC-Payload-Digest: sha256:{digest}",
    ]
    if url is not None:
        # A header value ends at a line break, so blanks and control characters are percent-encoded.
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if page_id is not None:
        head.append(f"X-Page-ID: {page_id}")
    if refers_to is not None:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"X-Refers-To-Page-ID: {refers_to}")
    pack = zlib.compressobj(5, zlib.DEFLATED, 31)  # 31: with a gzip header, which holds no time
    return pack.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + pack.flush()


class _Archive:
    """One archive file while it is being written."""

    def __init__(self, folder: str, name: str):
        self.fs, self.folder = pafs.FileSystem.from_uri(folder)
        self.name, self.temporary = name, f"{self.folder}/_{name}.{uuid.uuid4().hex}"
        self.stream = self.fs.open_output_stream(self.temporary, compression=None)
        self.records = self.size = 0
        self.first = self.last = None

    def add(self, page_id, record: bytes) -> None:
        self.stream.write(record)
        self.first = page_id if self.records == 0 else self.first
        self.last = page_id
        self.records += 1
        self.size += len(record)

    def commit(self) -> tuple:
        self.stream.close()
        final = f"{self.folder}/{self.name}"
        if self.fs.get_file_info(final).type == pafs.FileType.NotFound:
            self.fs.move(self.temporary, final)
        else:  # an earlier attempt of this task has committed the same bytes
            self.fs.delete_file(self.temporary)
        return (self.name, self.records, self.size, self.first, self.last)


def write_archives(
    pages: DataFrame,
    folder: str,
    shard_bytes: int = 128 << 20,
    file_bytes: int = 64 << 20,
    shared_from: int = 100,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to ``folder``; returns the stored manifest.

    Of the pages with equal html of at least ``shared_from`` bytes, those with
    the smallest page_id become response records and the others revisits of
    it. A null html is an empty payload; a null url leaves out the header that
    holds it; a null page_id is never a revisit and goes to the first shard.
    Repeated rows are all written. No page gives no file and an empty manifest.
    """
    spark = pages.sparkSession
    rows = pages.select("page_id", "url", utf8("html").alias("payload")).withColumn("digest", F.sha2("payload", 256))
    facts = stored(rows.select("page_id", "digest", F.octet_length("payload").alias("size")), "warc-facts")
    first = (
        facts.filter(F.col("size") >= shared_from)
        .groupBy("digest")
        .agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    # A marker row sorts just before the rows of its page and payload, so html is shuffled once and never joined.
    markers = (
        salted_join(facts.select("page_id", "digest"), first, ["digest"])
        .filter("page_id > refers_to")
        .select("page_id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("binary").alias("payload"), "digest", "refers_to")
    )
    total = facts.agg(F.sum("size")).first()[0] or 0
    shards = min(MOST_SHARDS, total // shard_bytes + 1)
    # The ids of smallest hash are an even sample that any run repeats.
    sample = facts.filter("page_id IS NOT NULL").select("page_id").orderBy(F.xxhash64("page_id")).limit(SAMPLE_IDS)
    ids = sorted(r[0] for r in sample.collect()) if shards > 1 else []
    limits = sorted({ids[len(ids) * i // shards] for i in range(1, shards)}) if ids else []

    @F.pandas_udf("int")
    def shard_of(page_id: pd.Series) -> pd.Series:
        return page_id.map(lambda v: 0 if pd.isna(v) else bisect_right(limits, v)).astype("int32")

    sorted_rows = (
        rows.withColumn("refers_to", F.lit(None).cast("long"))
        .unionByName(markers)
        .withColumn("shard", shard_of("page_id"))
        .repartition(len(limits) + 1, "shard")
        .sortWithinPartitions("shard", "page_id", "digest", F.col("payload").isNotNull(), "url")
    )
    fs, path = pafs.FileSystem.from_uri(folder)
    fs.create_dir(path, recursive=True)
    arrow = to_arrow_schema(T.StructType.fromDDL(MANIFEST))

    def write(batches):
        archive, at, roll, marked = None, None, 0, (None, None, None)
        for batch in batches:
            for page_id, url, payload, digest, refers_to, shard in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if payload is None:
                    marked = (page_id, digest, refers_to)
                    continue
                if archive and (shard != at or archive.size >= file_bytes):
                    yield to_batch([archive.commit()], arrow)
                    archive = None
                if not archive:
                    roll = roll + 1 if shard == at else 0
                    at = shard
                    archive = _Archive(folder, f"pages-{shard:05d}-{roll:05d}.warc.gz")
                target = marked[2] if marked[:2] == (page_id, digest) else None
                archive.add(page_id, _record(page_id, url, payload, digest, target, date))
        if archive:
            yield to_batch([archive.commit()], arrow)

    sorted_rows.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def _records(stream):
    """Headers and block of each record of an archive."""
    with gzip.GzipFile(fileobj=stream) as lines:
        while lines.readline():
            head = {}
            while (line := lines.readline().rstrip(b"\r\n")):
                key, _, value = line.decode().partition(": ")
                head[key] = value
            block = lines.read(int(head["Content-Length"]))
            lines.read(4)
            yield head, block


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of the archives that ``folder``'s manifest lists, each checked against its digests."""
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    files = manifest.select("file").repartition(max(1, manifest.count()), "file")

    def read(file):
        fs, path = pafs.FileSystem.from_uri(folder)
        with fs.open_input_stream(f"{path}/{file}", compression=None) as stream:
            for head, block in _records(stream):
                http, _, payload = block.partition(b"\r\n\r\n")
                digest = head["WARC-Payload-Digest"].removeprefix("sha256:")
                whole = head["WARC-Type"] == "response"
                if "sha256:" + hashlib.sha256(block).hexdigest() != head["WARC-Block-Digest"] or (
                    whole and hashlib.sha256(payload).hexdigest() != digest
                ):
                    raise ValueError(f"{file}: record {head['WARC-Record-ID']} does not match its digest")
                yield (
                    int(head["X-Page-ID"]) if "X-Page-ID" in head else None,
                    head.get("WARC-Target-URI"),
                    int(re.search(rb"Content-Length: (\d+)", http)[1]),
                    digest,
                    head["WARC-Type"],
                    int(head["X-Refers-To-Page-ID"]) if not whole else None,
                )

    return flat_map(files, read, RECORD)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, then list the records found in the archives."""
    folder = new_folder(spark, "warc")
    write_archives(table(spark, tables_dir, "pages"), folder)
    return read_archives(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )
