"""Converts legacy ARC archives to WARC, with revisit records for repeated payloads.

ARC comes in two versions. The first record of a file names its version and with
it the fields of every header line; each record's declared length says where the
next begins. WARC's identifiers, timestamps, types and digests are synthesised
from those fields and the payload.

WARC files are written by Spark's text writer, whose line separator is the blank
line that ends a WARC record, so they work on any file system that Spark knows.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Fields of an ARC header line by archive version.
ARC_FIELDS = {
    1: ("url", "ip", "date", "mime", "length"),
    2: ("url", "ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length"),
}
END_OF_RECORD = "\r\n\r\n"
HTTP_SPLIT = b"\r\n\r\n"
RECORDS = "url string, ip string, date string, mime string, head string, payload binary, payload_bytes long, payload_digest string"
HTTP_RESPONSE = "application/http; msgtype=response"
WARC_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


def parse_arc(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, content) of each record after the version record.

    Raises ValueError where a header line or a declared length does not fit.
    """
    at, fields = 0, None
    while at < len(data):
        if data[at : at + 1] == b"\n":
            at += 1
            continue
        end = data.find(b"\n", at)
        values = data[at : end if end >= 0 else len(data)].decode("utf-8", "replace").split(" ")
        if not values[-1].strip().isdigit() or end < 0:
            raise ValueError(f"no declared length in the ARC header line at byte {at}")
        content, at = data[end + 1 : end + 1 + int(values[-1])], end + 1 + int(values[-1])
        if at > len(data):
            raise ValueError("an ARC record is cut off")
        if fields is None:
            version = int(content.split(b" ", 1)[0])
            if not values[0].startswith("filedesc://") or version not in ARC_FIELDS:
                raise ValueError("an ARC file must begin with a version record")
            fields = ARC_FIELDS[version]
        elif len(values) != len(fields):
            raise ValueError(f"an ARC header line has {len(values)} fields instead of {len(fields)}")
        else:
            yield dict(zip(fields, values, strict=True)), content


def split_http(content: bytes) -> tuple[str, bytes]:
    """The head, without the blank line that ends it, and the payload."""
    head, _, payload = content.partition(HTTP_SPLIT)
    return head.decode("utf-8", "replace"), payload


def _unpacked(data: bytes) -> bytes:
    return gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """The records (RECORDS) of all ARC files under `path`, plain or gzipped.

    The content of an HTTP response is split into head and payload. Any other, such
    as a DNS answer, is all payload, and its head is null. A file is read by one task, so
    files should stay at the usual few hundred megabytes. No files, no rows.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for data in b["content"]:
                rows, size = [], 0
                for fields, content in parse_arc(_unpacked(data)):
                    head, payload = split_http(content) if content.startswith(b"HTTP/") else (None, content)
                    rows.append((
                        fields["url"], fields["ip"], fields["date"], fields["mime"], head,
                        payload, len(payload), "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                    ))
                    size += len(payload)
                    if size > 8_000_000:
                        yield pd.DataFrame(rows, columns=names)
                        rows, size = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=names)

    names = [f.split()[0] for f in RECORDS.split(", ")]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.where("length > 0").select("content").mapInPandas(read, RECORDS)


def find_revisits(records: DataFrame, key: str, least_bytes: int) -> DataFrame:
    """(key, refers_to) of the records whose payload a later key has as well.

    Of equal payloads of `least_bytes` or more, the record with the largest key
    stays a response; the others refer to it. Keys must be unique. Only digests
    are shuffled, first summed up per digest.
    """
    large = records.where(F.col("payload_bytes") >= least_bytes).select(key, "payload_digest", "payload_bytes")
    kept = large.groupBy("payload_digest", "payload_bytes").agg(F.max(key).alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return large.join(kept, ["payload_digest", "payload_bytes"]).where(F.col(key) != F.col("refers_to")).select(key, "refers_to")


def record_id(key: Column) -> Column:
    """A WARC record identifier that is the same whenever the same key is converted."""
    h = F.sha2(F.concat(F.lit("record "), key.cast("string")), 256)
    parts = [F.substring(h, 1, 8), F.substring(h, 9, 4), F.concat(F.lit("8"), F.substring(h, 14, 3)), F.concat(F.lit("8"), F.substring(h, 18, 3)), F.substring(h, 21, 12)]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def write_warc(records: DataFrame, revisits: DataFrame, key: str, path: str) -> None:
    """Write RECORDS with a `key` as gzipped WARC 1.1 files in the new folder `path`.

    A revisit keeps its HTTP head and the digest and size of its payload, not the
    payload. Records without an HTTP head become resources of their own content type.
    The date 20200102030405 becomes 2020-01-02T03:04:05Z.
    """
    linked = records.join(revisits, key, "left")
    new, http = F.col("refers_to").isNull(), F.col("head").isNotNull()
    part = lambda at, size: F.substring("date", at, size)
    date = F.concat(F.concat_ws("-", part(1, 4), part(5, 2), part(7, 2)), F.lit("T"), F.concat_ws(":", part(9, 2), part(11, 2), part(13, 2)), F.lit("Z"))
    block = F.concat(F.when(http, F.concat("head", F.lit(END_OF_RECORD))).otherwise(""), F.when(new, F.col("payload").cast("string")).otherwise(""))
    fields = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(~new, "revisit").when(http, "response").otherwise("resource")),
        F.concat(F.lit("WARC-Record-ID: "), record_id(F.col(key))),
        F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
        F.concat(F.lit("WARC-IP-Address: "), F.col("ip")),
        F.concat(F.lit("WARC-Date: "), date),
        F.concat(F.lit("WARC-Payload-Digest: "), F.col("payload_digest")),
        F.concat(F.lit("WARC-Identified-Payload-Type: "), F.col("mime")),
        F.when(~new, F.concat(F.lit(f"WARC-Profile: {WARC_PROFILE}\r\nWARC-Refers-To: "), record_id(F.col("refers_to")))),
        F.concat(F.lit("X-Payload-Length: "), F.col("payload_bytes")),
        F.concat(F.lit("Content-Type: "), F.when(http, HTTP_RESPONSE).otherwise(F.col("mime"))),
        F.concat(F.lit("Content-Length: "), F.octet_length("block")),
    ]
    value = F.concat(F.concat_ws("\r\n", *fields), F.lit(END_OF_RECORD), F.col("block"))
    linked.withColumn("block", block).select(value.alias("value")).write.option("lineSep", END_OF_RECORD).option("compression", "gzip").text(path)


def parse_warc(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(named fields, block) of each record, by declared lengths."""
    at = 0
    while at < len(data):
        end = data.find(HTTP_SPLIT, at)
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")
        if end < 0 or not lines[0].startswith("WARC/"):
            raise ValueError(f"no WARC header at byte {at}")
        fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
        start = end + len(HTTP_SPLIT)
        at = start + int(fields["content-length"])
        if data[at : at + 4] != HTTP_SPLIT:
            raise ValueError(f"the WARC record that ends at byte {at} is damaged")
        yield fields, data[start:at]
        at += len(HTTP_SPLIT)


WARC_RECORDS = "record_id string, record_type string, refers_to_id string, url string, date string, content_type string, head string, payload_bytes long, payload_digest string"


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records (WARC_RECORDS) of all WARC files under `path`.

    The digest of a response or resource is computed from the payload that was read
    and must be the declared one; a revisit has the declared one. All are lower-case hex.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for data in b["content"]:
                rows = []
                for f, block in parse_warc(_unpacked(data)):
                    head, payload = split_http(block) if f["content-type"] == HTTP_RESPONSE else (None, block)
                    declared = base64.b32decode(f["warc-payload-digest"].removeprefix("sha1:")).hex()
                    if f["warc-type"] != "revisit" and (hashlib.sha1(payload).hexdigest(), len(payload)) != (declared, int(f["x-payload-length"])):
                        raise ValueError(f"payload of {f['warc-record-id']} is damaged")
                    rows.append((
                        f["warc-record-id"], f["warc-type"], f.get("warc-refers-to"), f.get("warc-target-uri"), f["warc-date"],
                        f["content-type"], head, int(f["x-payload-length"]), declared,
                    ))
                yield pd.DataFrame(rows, columns=names)

    names = [f.split()[0] for f in WARC_RECORDS.split(", ")]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.where("length > 0").select("content").mapInPandas(read, WARC_RECORDS)
