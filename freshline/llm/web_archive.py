"""Web archives (WARC) of pages, and an index of their captures in global order.

Every record is a gzip member of its own, so that it can be fetched alone by the
offset and length that the index gives (`record_at`), and so that many tasks
read one archive. The captures of an archive, sorted by URL key and time, are one
run, and the runs are merged into capture histories that are in order over the
whole collection.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import struct
import zlib
from collections.abc import Iterator, Sequence
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freshline.llm.storage import stored
from freshline.operators.joins import bounded_broadcast
from freshline.sources.tables import read_table
from freshline.sources.workspace import new_run_dir

VERSION, BREAK = "WARC/1.1", "\r\n"
RESPONSE, REVISIT = "response", "revisit"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Payloads of at least this many bytes are stored once.
MIN_SHARED_BYTES = 0
#: Captures merged by one task, about; each takes some 300 bytes there.
MERGED_TOGETHER = 200_000

#: Gzip headers: of a record's first member, and of those that continue a very long record.
FIRST, NEXT = b"\x1f\x8b\x08\0\0\0\0\0\0\xff", b"\x1f\x8b\x08\0\0\0\0\0\0\x03"
#: A member ends with its length as four bytes, the highest last. Below this length the last byte is 0.
MEMBER_BYTES = (1 << 24) - 1
#: Bytes of compressed records handed back to Spark at once, about.
BATCH_BYTES = 4 << 20

CAPTURE = ("page_id bigint, url string, captured_at string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, "
           "archive string, piece bigint, offset bigint, length bigint")


def payload_digest(payload: Column) -> Column:
    """Base32 SHA-1 of a string's UTF-8 bytes: groups of five hexadecimal digits are four of base 32."""
    digits = F.sha1(payload)
    part = lambda k: F.lpad(F.conv(F.substring(digits, 5 * k + 1, 5), 16, 32), 4, "0")
    return F.translate(F.concat(*[part(k) for k in range(8)]), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def with_record_types(pages: DataFrame, min_bytes: int = MIN_SHARED_BYTES) -> DataFrame:
    """Adds payload, payload_bytes, payload_digest, record_type and refers_to.

    The page with the smallest page_id of those with equal payloads is the
    response; the others refer to it.
    """
    pages = pages.withColumn("payload", F.coalesce("html", F.lit(""))).withColumns({
        "payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": payload_digest(F.col("payload"))})
    copies = (
        pages.where(F.col("payload_bytes") >= min_bytes).groupBy("payload_digest")
        .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("copies")).where("copies > 1").drop("copies")
    )
    again = F.col("first_id").isNotNull() & (F.col("page_id") != F.col("first_id"))
    return pages.join(copies, "payload_digest", "left").withColumns({
        "record_type": F.when(again, REVISIT).otherwise(RESPONSE), "refers_to": F.when(again, F.col("first_id"))}).drop("first_id")


def warc_record(captured_at: str) -> Column:
    """The text of a record."""
    one_line = lambda c: F.regexp_replace(F.coalesce(c, F.lit("")), r"[\r\n]+", " ")
    revisit = F.col("record_type") == REVISIT
    fields = [
        F.lit(VERSION), F.concat(F.lit("WARC-Type: "), "record_type"),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), one_line(F.col("url"))), F.lit(f"WARC-Date: {captured_at}"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "payload_digest"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), "refers_to", F.lit(">"))),
        F.when(revisit, F.lit(f"WARC-Profile: {SAME_PAYLOAD}")),
        F.when(revisit, F.concat(F.lit("X-Payload-Length: "), "payload_bytes")),
        F.lit("Content-Type: text/html"),
        F.concat(F.lit("Content-Length: "), F.when(revisit, 0).otherwise(F.col("payload_bytes"))),
    ]
    return F.concat(F.concat_ws(BREAK, *fields), F.lit(2 * BREAK), F.when(revisit, "").otherwise(F.col("payload")), F.lit(2 * BREAK))


def packed(record: bytes) -> bytes:
    """A record as a gzip member, or several if it is very long."""
    members = []
    for start in range(0, len(record), MEMBER_BYTES):
        part = record[start:start + MEMBER_BYTES]
        deflate = zlib.compressobj(wbits=-15)
        members += [NEXT if start else FIRST, deflate.compress(part), deflate.flush(), struct.pack("<II", zlib.crc32(part), len(part))]
    return b"".join(members)


def unpacked(members: bytes) -> tuple[bytes, int]:
    """The record of `packed`, and its packed length. The first header and the last byte, which is always 0, may be missing."""
    rest = members.removeprefix(FIRST)
    length, parts = len(FIRST) + len(rest), []
    while True:
        inflate = zlib.decompressobj(wbits=-15)
        parts.append(inflate.decompress(rest))
        rest = inflate.unused_data
        if zlib.crc32(parts[-1]) != int.from_bytes(rest[:4], "little"):
            raise ValueError("damaged record")
        if len(rest) <= 8:
            return b"".join(parts), length + 8 - len(rest)
        rest = rest[8 + len(NEXT):]


def write_archives(pages: DataFrame, folder: str, captured_at: dt.datetime) -> None:
    """Write a record per page into WARC files under `folder`, each record compressed alone."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for record in batch.column(0).cast(pa.binary()):
                held.append(packed(record.as_py())[:-1])
                size += len(held[-1])
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], names=["value"])
                    held, size = [], 0
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], names=["value"])

    record = warc_record(captured_at.strftime("%Y-%m-%dT%H:%M:%SZ"))
    # Spark ends each row with the line separator, here the last byte of its member.
    with_record_types(pages).select(record.alias("value")).mapInArrow(pack, "value binary").select(F.col("value").cast("string")).write.option("lineSep", "\0").text(folder)


def parsed(record: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of a record."""
    head, _, rest = record.partition(2 * BREAK.encode())
    fields = dict(line.split(": ", 1) for line in head.decode().split(BREAK)[1:])
    return fields, rest[:int(fields["Content-Length"])]


def record_at(archive: BinaryIO, offset: int, length: int) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of the record that an index row names, from its opened archive."""
    archive.seek(offset)
    return parsed(unpacked(archive.read(length))[0])


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the archives under `folder`, with its archive, offset and length there.

    Payload length and digest come from the stored bytes, or for revisits from the header.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, offset = None, 0
        number = lambda urn: int(urn[10:-1]) if urn[10:-1] else None
        for batch in batches:
            held = []
            for archive, piece, members in zip(*batch.columns):
                if place != (place := (archive.as_py(), piece.as_py())):
                    offset = 0
                record, length = unpacked(members.as_py())
                fields, payload = parsed(record)
                kind = fields["WARC-Type"]
                if kind == REVISIT:
                    size, digest = int(fields["X-Payload-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
                else:
                    size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
                held.append((number(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], fields["WARC-Date"], kind,
                             number(fields["WARC-Refers-To"]) if kind == REVISIT else None, size, digest, *place, offset, length))
                offset += length
            if held:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names=names)

    names = [field.split()[0] for field in CAPTURE.split(", ")]
    types = [pa.int64() if "bigint" in field else pa.string() for field in CAPTURE.split(", ")]
    # A piece is what one task reads of an archive; it starts with the first record that starts in it.
    rows = (spark.read.option("lineSep", (b"\0" + FIRST).decode("latin-1")).option("encoding", "ISO-8859-1").option("recursiveFileLookup", True).text(folder)
            .select(F.col("_metadata.file_path").alias("archive"), F.col("_metadata.file_block_start").alias("piece"), F.col("value").cast("binary")))
    captures = stored(rows.mapInArrow(parse, CAPTURE).withColumn("url_key", url_key(F.col("url"))), "captures")
    earlier = Window.partitionBy("archive").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = captures.groupBy("archive", "piece").agg(F.sum("length").alias("bytes")).select(
        "archive", "piece", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("start"))
    return captures.join(bounded_broadcast(pieces), ["archive", "piece"]).withColumn("offset", F.col("start") + F.col("offset")).drop("piece", "start")


def url_key(url: Column) -> Column:
    """Sort key that keeps a site together: host labels from right to left, then the rest, in lower case."""
    parts = r"(?s)^(?:[^/?#]*://)?(?:www\.)?([^/?#:]*)(?::\d+)?(.*)$"
    lower = F.lower(F.coalesce(url, F.lit("")))
    host = F.array_join(F.reverse(F.split(F.regexp_extract(lower, parts, 1), r"\.")), ",")
    return F.concat(host, F.lit(")"), F.regexp_extract(lower, parts, 2))


class LoserTree:
    """Merges sorted runs; each next item costs one comparison per level of the tree."""

    def __init__(self, runs: Sequence[Iterator[tuple]]):
        self.runs = list(runs)
        self.heads = [next(run, None) for run in self.runs]
        self.losers = [-1] * len(self.runs)  # the loser of each inner match; place 0 holds the winner
        for leaf in range(len(self.runs)):
            self._play(leaf)

    def _before(self, a: int, b: int) -> bool:
        """Whether run a's head comes before run b's; ended runs come last, equal heads in the order of their runs."""
        if self.heads[a] is None or self.heads[b] is None:
            return self.heads[a] is not None
        return (self.heads[a], a) < (self.heads[b], b)

    def _play(self, winner: int) -> None:
        match = (winner + len(self.runs)) // 2
        while match > 0:
            other = self.losers[match]
            if other < 0:  # while the tree is built, the first to arrive waits for its opponent
                self.losers[match] = winner
                return
            if self._before(other, winner):
                self.losers[match], winner = winner, other
            match //= 2
        self.losers[0] = winner

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and self.heads[winner := self.losers[0]] is not None:
            yield self.heads[winner]
            self.heads[winner] = next(self.runs[winner], None)
            self._play(winner)


def merged_histories(captures: DataFrame, together: int = MERGED_TOGETHER) -> DataFrame:
    """The captures of `read_captures` in global order of URL key, time and page_id.

    Adds part and place: rows ordered by these two are in order.
    Each archive is a run. Runs are cut at shared boundaries of the full sort
    key, so that even one URL's captures spread over many tasks, and each task
    merges its piece of every run.
    """
    key = ["url_key", "captured_at", "page_id"]
    parts = max(1, -(-captures.count() // together))
    names = [*captures.columns, "part", "place"]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = [batch for batch in batches if len(batch)]
        if not pieces:
            return
        table = pa.Table.from_batches(pieces)
        columns = [table.column(name).to_pylist() for name in key]
        runs: dict[str, list[tuple]] = {}
        # Rows come sorted within each archive.
        for row, (archive, url, at, page) in enumerate(zip(table.column("archive").to_pylist(), *columns)):
            runs.setdefault(archive, []).append((url, at, page is not None, page or 0, row))
        order = [row for *_, row in LoserTree([iter(run) for run in runs.values()])]
        table = table.take(pa.array(order)).append_column("place", pa.array(range(len(order)), pa.int64()))
        yield from table.select(names).to_batches()

    ranged = captures.repartitionByRange(parts, *key).withColumn("part", F.spark_partition_id())
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ranged.schema) + ", place bigint"
    return ranged.sortWithinPartitions("archive", *key).mapInArrow(merge, schema)


def archived(pages: DataFrame, captured_at: dt.datetime, folder: str | None = None) -> DataFrame:
    """Archive the pages and return their capture histories, read back from the archives.

    `pages` needs page_id, url and html; other columns are ignored. A missing page is stored
    with an empty payload, a missing URL as an empty one. Rows that repeat a
    page_id get a record each.
    """
    folder = folder or f"{new_run_dir(pages.sparkSession, 'web-archive')}/warc"
    write_archives(pages.select("page_id", "url", "html"), folder, captured_at)
    return merged_histories(read_captures(pages.sparkSession, folder))


def page_captures(spark: SparkSession, base_dir: str, captured_at: dt.datetime = dt.datetime(2026, 6, 9)) -> DataFrame:
    """The capture index of an archive that holds every page."""
    return archived(read_table(spark, base_dir, "pages"), captured_at).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "archive", "offset", "length", "part", "place")
