"""WARC archives compressed with Zstandard: a frame for each record, a shared dictionary in front.

Spark writes the archives as text files of binary lines. The line separator is
an empty skippable frame, which every Zstandard reader passes over, so the files
are valid on any storage that Spark writes to.
"""

from __future__ import annotations

import hashlib
import struct
from urllib.parse import quote

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import tables
from blotter.sources import storage

#: First four bytes of the frame that holds the dictionary, and of the empty frames between records.
DICTIONARY_FRAME = 0x184D2A5D
EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0).decode()
ZSTD_MAGIC = b"\x28\xb5\x2f\xfd"
#: Smaller payloads are stored again instead of referring to an equal one.
REVISIT_BYTES = 100
#: The dictionary is trained on the starts of so many pages.
SAMPLE_PAGES, SAMPLE_CHARS, DICTIONARY_BYTES = 500, 8192, 32_768
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ_BYTES = 16_384


def record(page_id, url: str | None, payload: bytes, size: int, digest: str, refers_to, date: str) -> bytes:
    """A response record, or a revisit record without payload if it refers to another page."""
    revisit = refers_to is not None
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % size + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:page:{page_id}>", "WARC-Date": date,
        "WARC-Target-URI": url and quote(url, safe=":/?#[]@!$&'()*+,;=%~"), "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit else None, "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes, first: bytes) -> dict[str, str]:
    line, *lines = head.split(b"\r\n")
    if not line.startswith(first) or not all(b":" in x for x in lines):
        raise ValueError("damaged header")
    return {k.decode().lower(): v.strip().decode() for k, _, v in (x.partition(b":") for x in lines)}


def parse(data: bytes) -> dict:
    """What a record says, checked against what it holds; ValueError if they differ."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = _fields(head, b"WARC/1.")
    length = int(fields["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError("wrong record length")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    size, digest = int(_fields(http, b"HTTP/1.")["content-length"]), fields["warc-payload-digest"].partition(":")[2]
    if fields["warc-type"] == "response" and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError("payload differs from its length or digest")
    return {"record_id": fields["warc-record-id"], "record_type": fields["warc-type"], "url": fields.get("warc-target-uri"),
            "payload_bytes": size, "payload_digest": digest, "refers_to": fields.get("warc-refers-to"), "payload": payload}


def frames(data: bytes):
    """The decompressed frames of an archive; a dictionary in the leading frame is used for all."""
    view, at, known = memoryview(data), 0, None
    while at < len(data):
        magic, size = struct.unpack_from("<II", data, at) if len(data) - at >= 8 else (0, 0)
        if magic >> 4 == DICTIONARY_FRAME >> 4:
            content = bytes(view[at + 8:at + 8 + size])
            if magic == DICTIONARY_FRAME and not at:
                if content.startswith(ZSTD_MAGIC):
                    content = zstandard.ZstdDecompressor().decompress(content)
                known = zstandard.ZstdCompressionDict(content)
            at += 8 + size
            continue
        one, parts = zstandard.ZstdDecompressor(dict_data=known).decompressobj(), []
        while not one.eof:
            if at >= len(data):
                raise ValueError("the archive ends inside a record")
            parts.append(one.decompress(view[at:at + _READ_BYTES]))
            at = min(at + _READ_BYTES, len(data))
        at -= len(one.unused_data)
        yield b"".join(parts)


def train_dictionary(pages: DataFrame) -> bytes | None:
    """A compression dictionary from some pages' starts; None if they are too few to train on."""
    rows = pages.where("length(html) > 0").select(F.left("html", F.lit(SAMPLE_CHARS))).limit(SAMPLE_PAGES).collect()
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [r[0].encode() for r in rows]).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return None


def write_archives(pages: DataFrame, path: str, date: str = "2025-01-01T00:00:00Z") -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) to archives in folder ``path``.

    The payload is the html in UTF-8; null counts as empty. Of equal payloads of
    at least REVISIT_BYTES the page with the smallest id has the response, the
    others refer to it. Rows that repeat that id are responses too.
    """
    dictionary = train_dictionary(pages)
    given = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    given = given.withColumn("size", F.octet_length("payload")).withColumn("digest", F.sha2("payload", 256))
    # Repeats are found among ids and digests alone. Pages then meet their entry by id and digest,
    # so that copies of one page, however many, spread over all tasks.
    ids = tables.stored(given.where(F.col("size") >= REVISIT_BYTES).select("digest", "page_id").distinct(), "warc_digests")
    firsts = ids.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    again = tables.stored(ids.join(firsts, "digest").where(~F.col("page_id").eqNullSafe(F.col("first")))
                          .select(F.col("digest").alias("of"), F.col("page_id").alias("by"), F.col("first").alias("refers_to")),
                          "warc_repeats")
    known = given.join(again, (F.col("digest") == F.col("of")) & F.col("page_id").eqNullSafe(F.col("by")), "left")
    rows = known.select("page_id", "url", F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"),
                        "size", "digest", "refers_to")

    def compress(batches):
        content = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        if dictionary:
            yield pd.DataFrame({"frame": [struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary]})
        zstd = zstandard.ZstdCompressor(level=3, dict_data=content)
        for batch in batches:
            whole = batch[["page_id", "refers_to"]].astype("Int64").astype(object)
            yield pd.DataFrame({"frame": [
                zstd.compress(record(None if pd.isna(i) else i, u, p or b"", s, d, None if pd.isna(r) else r, date))
                for i, u, p, s, d, r in zip(whole["page_id"], batch["url"], batch["payload"], batch["size"],
                                            batch["digest"], whole["refers_to"])]})

    (rows.mapInPandas(compress, "frame binary").select(F.col("frame").cast("string").alias("value"))
     .write.option("lineSep", EMPTY_FRAME).option("maxRecordsPerFile", 0).text(path))


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of the archives in ``path``; a damaged record or archive stops the read with its reason."""
    columns = "record_id string, record_type string, url string, payload_bytes long, payload_digest string, refers_to string"

    def decode(batches):
        for batch in batches:
            for content in batch["content"]:
                rows, held = [], 0
                for frame in frames(content):
                    rows.append(parse(frame))
                    held += len(frame) if payloads else 500
                    if held > 16_000_000:
                        yield pd.DataFrame(rows)
                        rows, held = [], 0
                if rows:
                    yield pd.DataFrame(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    if payloads:
        return files.mapInPandas(decode, columns + ", payload binary")
    return files.mapInPandas(lambda batches: (b.drop(columns="payload") for b in decode(batches)), columns)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every crawled page, then list the archives' records as they read back."""
    path = storage.run_folder(spark, "warc")
    write_archives(tables.pages(spark, data_dir), path)
    number = lambda name: F.expr(f"try_cast(regexp_extract({name}, '<urn:page:(.*)>', 1) as bigint)")
    return read_archives(spark, path, payloads=False).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"))
