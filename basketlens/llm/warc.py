"""Web archives: write pages as WARC records in Zstandard files, and read such files back.

An archive starts with a skippable frame that holds the dictionary; every
record after it is one frame of its own.  Pages whose payload another page
with a smaller page_id already has are written as revisit records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import sys
from collections.abc import Iterator

import pandas as pd
import pyarrow.fs
import zstandard
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.common import read, stored
from basketlens.session import output_dir
from basketlens.sources.tables import small_side

# Functions travel to Python workers by value, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Magic number of the frame that holds the dictionary, and of an ordinary Zstandard frame.
DICTIONARY_FRAME, ZSTD_FRAME = 0x184D2A5D, b"\x28\xb5\x2f\xfd"
#: Pages from which the dictionary is trained, at most, and its size.
SAMPLE_PAGES, DICTIONARY_BYTES = 300, 32_768
#: Compressed bytes after which a new archive is begun.
ARCHIVE_BYTES = 32_000_000
#: Tasks that read archives, at most; below that every archive has one of its own.
READ_TASKS = 20_000
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _filesystem(path: str):
    """File system and path of a folder; one without a scheme is on a mounted disk."""
    path = re.sub(r"^s3[an]:", "s3:", path)  # Hadoop's names for the same store
    return pyarrow.fs.FileSystem.from_uri(path if re.match(r"\w+:", path) else f"file://{path}")


def train_dictionary(pages: DataFrame) -> bytes:
    """A dictionary from at most ``SAMPLE_PAGES`` pages; b'' when they are too few to train one."""
    # Only hashes are sorted; the texts of the chosen pages are read afterwards.
    pages = pages.where("html <> ''").select("html", F.xxhash64("page_id", "html").alias("pick"))
    picks = [r.pick for r in pages.select("pick").orderBy("pick").limit(SAMPLE_PAGES).collect()]
    sample = pages.where(F.col("pick").isin(picks)).select("pick", F.substring("html", 1, 100_000).alias("html"))
    texts = [r.html.encode() for r in sample.dropDuplicates(["pick"]).orderBy("pick").collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts).as_bytes()
    except zstandard.ZstdError:
        return b""


def record(page_id, url, payload: bytes, first, date: str) -> bytes:
    """One WARC record; ``first`` is the page whose payload this one repeats, or None."""
    block = HTTP_HEAD + payload if first is None else HTTP_HEAD
    head = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        # Line breaks would end the header.
        "WARC-Target-URI": re.sub(r"[\r\n]", lambda m: f"%{ord(m[0]):02X}", url or ""),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if first is not None:
        head |= {"WARC-Refers-To": f"<urn:page:{first}>", "WARC-Profile": PROFILE, "Payload-Length": len(payload)}
    lines = [f"{k}: {v}" for k, v in (head | {"Content-Length": len(block)}).items()]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, date: str = "2025-01-01T00:00:00Z", min_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) below ``folder``; returns the archives' paths.

    Of equal payloads of at least ``min_bytes`` bytes, the page with the smallest
    page_id is a response record and the others revisit it; rows that repeat that
    page_id are responses too.  A NULL html is an empty payload.  Every attempt of a task
    writes files of its own, and only those of attempts that succeed are returned.
    """
    dictionary = train_dictionary(pages)
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("_key", F.unhex(F.sha1("html")))
    first = pages.where(F.octet_length("html") >= min_bytes).groupBy("_key").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    first = small_side(stored(first.where("n > 1").drop("n"), "warc_repeated"))
    pages = pages.join(first, "_key", "left").drop("_key")
    pages = pages.withColumn("first", F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first")))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, root = _filesystem(folder)
        fs.create_dir(root, recursive=True)
        packer = zstandard.ZstdCompressor(
            level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None, write_checksum=True
        )
        task, out, size, names = TaskContext.get(), None, 0, []
        for batch in batches:
            for page_id, url, html, repeats in batch.astype(object).where(batch.notna(), None).itertuples(index=False):
                if out is None:
                    names.append(f"{task.partitionId():06d}-{task.taskAttemptId()}-{len(names):04d}.warc.zst")
                    out, size = fs.open_output_stream(f"{root}/{names[-1]}"), 0
                    out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                size += out.write(packer.compress(record(page_id, url, html.encode(), repeats, date)))
                if size > ARCHIVE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        yield pd.DataFrame({"archive": [f"{folder}/{n}" for n in names]}, dtype=object)

    return stored(pages.select("page_id", "url", "html", F.col("first").cast("string")).mapInPandas(write, "archive string"), "warc_archives")


def frames(stream) -> Iterator[bytes]:
    """The records of an archive, one decompressed frame at a time."""
    magic, size = struct.unpack("<II", stream.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not begin with a dictionary frame")
    dictionary = stream.read(size)
    if len(dictionary) != size:
        raise ValueError("the dictionary frame is cut off")
    if dictionary.startswith(ZSTD_FRAME):
        dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
    unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    data = stream.read(1 << 20)
    while data:
        frame, parts = unpacker.decompressobj(), []
        while not frame.eof:
            if not data:
                raise ValueError("the last record is cut off")
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else stream.read(1 << 20)
        yield b"".join(parts)
        data = data or stream.read(1 << 20)


def parse_record(raw: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and payload of a record; raises ValueError when a header or length is wrong."""
    head, found, rest = raw.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    if not found or not re.fullmatch(r"WARC/1\.[01]", version):
        raise ValueError(f"not a WARC record: {version[:40]!r}")
    headers = dict(line.split(": ", 1) for line in lines if ": " in line)
    missing = {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"} - headers.keys()
    if len(headers) != len(lines) or missing:
        raise ValueError(f"bad or missing headers: {sorted(missing)}")
    size = int(headers["Content-Length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"{headers['WARC-Record-ID']}: Content-Length is {size}, the block has {len(rest) - 4} bytes")
    payload = rest[:size].partition(b"\r\n\r\n")[2]
    digest = headers.get("WARC-Payload-Digest", "").removeprefix("sha1:")
    if headers["WARC-Type"] == "response" and digest and digest != payload_digest(payload):
        raise ValueError(f"{headers['WARC-Record-ID']}: the payload does not match its digest")
    return headers, payload


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read the records of the files in ``archive``: one row per record, with its ``payload`` if asked for.

    Files are read frame by frame, so a task holds one record at a time.  A
    revisit has no payload of its own; its length and digest are those of the page it repeats.
    """
    columns = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"][: 7 if with_payload else 6]

    def page(uri: str | None) -> int | None:
        digits = re.sub(r"^<urn:page:|>$", "", uri or "")
        return int(digits) if digits else None

    def load(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["archive"]:
                fs, name = _filesystem(path)
                rows, size = [], 0
                with fs.open_input_stream(name) as stream:
                    for raw in frames(stream):
                        h, payload = parse_record(raw)
                        revisit = h["WARC-Type"] == "revisit"
                        rows.append((
                            page(h["WARC-Record-ID"]), h.get("WARC-Target-URI"), h["WARC-Type"], page(h.get("WARC-Refers-To")),
                            int(h["Payload-Length"]) if revisit else len(payload),
                            h["WARC-Payload-Digest"].removeprefix("sha1:"), None if revisit else payload,
                        ))
                        size += len(payload) * with_payload + 500
                        if size > 8_000_000:
                            yield pd.DataFrame([r[: len(columns)] for r in rows], columns=columns, dtype=object)
                            rows, size = [], 0
                if rows:
                    yield pd.DataFrame([r[: len(columns)] for r in rows], columns=columns, dtype=object)

    schema = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"
    # The paths are few bytes but stand for large files, so their number sets the number of tasks.
    files = archives.repartition(min(max(archives.count(), 1), READ_TASKS))
    return files.mapInPandas(load, schema + ", payload binary" * with_payload)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every crawled page, read the archives back, and list what each record holds."""
    archives = write_archives(read(spark, data_dir, "pages"), output_dir(spark, "warc"))
    records = read_archives(archives, with_payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
