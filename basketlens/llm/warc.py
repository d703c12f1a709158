"""WARC archives in seekable Zstandard bundles.

Records are grouped into frames that are compressed apart, and each bundle ends with a
seek table in a skippable frame, so any Zstandard reader can unpack the whole bundle and
a reader that knows the table can fetch one record by unpacking one frame. An index maps
record identifiers to (bundle, frame, offset in the frame).

Bundles travel as rows with their bytes, so they can be kept on any store that Spark
writes; ``save_files`` puts them down as ``.warc.zst`` files on a mounted folder.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.common import cut, read_table, written

FRAME_BYTES = 256 * 1024
BUNDLE_BYTES = 8 * 1024 * 1024
# Payloads below this size are stored again rather than referred to.
REVISIT_BYTES = 1000

SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1

BUNDLES = ("bundle string, content binary, "
           "records array<struct<page_id:long,frame:int,offset:long,length:long>>")
RECORDS = ("page_id long, payload_bytes long, payload_digest string, record_type string, "
           "refers_to long, url string, bundle string, frame int, frame_offset long")


def _identifier(page_id: int) -> str:
    return f"<urn:page:{page_id}>"


def _page_id(identifier: str | None) -> int | None:
    return int(identifier.rpartition(":")[2].rstrip(">")) if identifier else None


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record. A revisit names the record with the same payload and has no block;
    its headers still state the digest and size of the full payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = b"" if refers_to is not None else payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}"]
    if page_id is not None:
        head.append(f"WARC-Record-ID: {_identifier(page_id)}")
    if url is not None:
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        head.append(f"WARC-Refers-To: {_identifier(refers_to)}")
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    head += [f"WARC-Payload-Digest: sha1:{digest}", f"WARC-Payload-Length: {len(payload)}",
             "Content-Type: text/html; charset=utf-8", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes, at: int = 0) -> tuple[dict[str, str], bytes, int]:
    """Headers and block of the record at ``at``, and where the next one starts."""
    end = data.index(b"\r\n\r\n", at)
    lines = data[at:end].decode().split("\r\n")
    if not lines[0].startswith("WARC/"):
        raise ValueError(f"no WARC record at byte {at}")
    headers = dict(line.split(": ", 1) for line in lines[1:])
    start = end + 4
    stop = start + int(headers["Content-Length"])
    return headers, data[start:stop], stop + 4


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The skippable frame that ends a bundle; ``frames`` has (packed, unpacked) sizes."""
    entries = b"".join(struct.pack("<II", *f) for f in frames)
    footer = struct.pack("<IBI", len(frames), 0, SEEKABLE_MAGIC)
    return struct.pack("<II", SKIPPABLE_MAGIC, len(entries) + len(footer)) + entries + footer


def read_seek_table(bundle: bytes) -> list[tuple[int, int, int]]:
    """(start, packed size, unpacked size) of each frame, read from the end of a bundle."""
    n, _, magic = struct.unpack("<IBI", bundle[-9:])
    if magic != SEEKABLE_MAGIC:
        raise ValueError("the bundle has no seek table")
    start, out = 0, []
    for packed, unpacked in struct.iter_unpack("<II", bundle[-9 - 8 * n:-9]):
        out.append((start, packed, unpacked))
        start += packed
    return out


def read_frame(bundle: bytes, frame: int) -> bytes:
    """One frame of a bundle, unpacked without touching the others."""
    start, packed, unpacked = read_seek_table(bundle)[frame]
    return zstandard.ZstdDecompressor().decompress(bundle[start:start + packed],
                                                   max_output_size=max(unpacked, 1))


def read_record(bundle: bytes, frame: int, offset: int) -> tuple[dict[str, str], bytes]:
    """The record that the index places at ``offset`` in ``frame``."""
    return parse_record(read_frame(bundle, frame), offset)[:2]


class _Bundle:
    """Gathers records into frames; a record never spans two."""

    def __init__(self):
        self.packer = zstandard.ZstdCompressor(level=3)
        self.parts, self.frames, self.index = [], [], []
        self.open, self.open_bytes, self.packed_bytes = [], 0, 0

    def add(self, page_id, record: bytes) -> None:
        self.index.append({"page_id": page_id, "frame": len(self.frames),
                           "offset": self.open_bytes, "length": len(record)})
        self.open.append(record)
        self.open_bytes += len(record)
        if self.open_bytes >= FRAME_BYTES:
            self.close_frame()

    def close_frame(self) -> None:
        if self.open:
            packed = self.packer.compress(b"".join(self.open))
            self.frames.append((len(packed), self.open_bytes))
            self.parts.append(packed)
            self.packed_bytes += len(packed)
            self.open, self.open_bytes = [], 0

    def row(self) -> dict:
        self.close_frame()
        content = b"".join(self.parts) + seek_table(self.frames)
        return {"bundle": hashlib.sha256(content).hexdigest()[:32], "content": content,
                "records": self.index}


def revisits(pages: DataFrame, least_bytes: int = REVISIT_BYTES) -> DataFrame:
    """(page_id, refers_to) of the pages whose payload another page with a larger id has
    too: of equal payloads of at least ``least_bytes``, the largest id keeps it."""
    payload = F.coalesce("html", F.lit(""))
    hashed = (pages.select("page_id", F.octet_length(payload).alias("size"),
                           F.unhex(F.sha1(payload.cast("binary"))).alias("digest"))
              .where((F.col("size") >= least_bytes) & F.col("page_id").isNotNull()))
    keepers = cut(hashed.groupBy("digest", "size")
                  .agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least"))
                  .where("least < refers_to").drop("least"))
    return (hashed.join(keepers, ["digest", "size"]).where("page_id < refers_to")
            .select("page_id", "refers_to").distinct())


def bundles(pages: DataFrame, least_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Write every page as a WARC record and return the bundles with their indexes.

    A null html is an empty payload; a page without id gets a record without identifier;
    repeated rows get a record each. Other columns of ``pages`` are ignored.
    """
    rows = (pages.select("page_id", "url", "html")
            .join(revisits(pages, least_bytes), "page_id", "left"))
    arrow = pa.schema([("bundle", pa.string()), ("content", pa.binary()), ("records", pa.list_(
        pa.struct([("page_id", pa.int64()), ("frame", pa.int32()), ("offset", pa.int64()),
                   ("length", pa.int64())])))])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = _Bundle()
        for batch in batches:
            for i in range(batch.num_rows):
                page_id, url, html, refers_to = (c[i].as_py() for c in batch.columns)
                bundle.add(page_id, record_bytes(page_id, url, (html or "").encode(), refers_to))
                if bundle.packed_bytes >= BUNDLE_BYTES:
                    yield pa.RecordBatch.from_pylist([bundle.row()], arrow)
                    bundle = _Bundle()
        if bundle.index:
            yield pa.RecordBatch.from_pylist([bundle.row()], arrow)

    return rows.mapInArrow(pack, BUNDLES)


def records(archive: DataFrame) -> DataFrame:
    """Read every record of the bundles back, frame by frame, with its place.

    The digest and size of a response are taken from the payload itself, those of a
    revisit from its headers; a payload that does not match its headers raises.
    """
    names = [f.split()[0] for f in RECORDS.split(", ")]

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                bundle = content.as_py()
                for frame in range(len(read_seek_table(bundle))):
                    data, at, rows = read_frame(bundle, frame), 0, []
                    while at < len(data):
                        head, block, after = parse_record(data, at)
                        stated = head["WARC-Payload-Digest"].removeprefix("sha1:")
                        digest, size = base64.b32decode(stated).hex(), int(head["WARC-Payload-Length"])
                        if head["WARC-Type"] == "response" and (
                                len(block), hashlib.sha1(block).hexdigest()) != (size, digest):
                            raise ValueError(f"damaged payload in bundle {name} at {frame}:{at}")
                        rows.append((_page_id(head.get("WARC-Record-ID")), size, digest,
                                     head["WARC-Type"], _page_id(head.get("WARC-Refers-To")),
                                     head.get("WARC-Target-URI"), name.as_py(), frame, at))
                        at = after
                    yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], arrow)

    types = {"long": pa.int64(), "string": pa.string(), "int": pa.int32()}
    arrow = pa.schema([(f.split()[0], types[f.split()[1]]) for f in RECORDS.split(", ")])
    return archive.select("bundle", "content").mapInArrow(unpack, RECORDS)


def save_files(archive: DataFrame, folder: str) -> None:
    """Write each bundle as ``<bundle>.warc.zst`` into ``folder``, which every executor
    must have mounted. A repeated task writes the same bytes under the same name."""
    def save(rows):
        os.makedirs(folder, exist_ok=True)
        for row in rows:
            target = os.path.join(folder, f"{row['bundle']}.warc.zst")
            part = f"{target}.{os.getpid()}.part"
            with open(part, "wb") as out:
                out.write(row["content"])
            os.replace(part, target)

    archive.select("bundle", "content").foreachPartition(save)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive the ``pages`` table in the shared folder and list its records as read back."""
    archive = written(bundles(read_table(spark, root, "pages")), "warc")
    return records(archive)
