"""Web archives: legacy ARC files become WARC files, and both can be read as tables.

An ARC file is a series of records, each a header line and as many bytes as
that line declares.  Its first record describes the file and tells the version.
Version 1 lines have five fields, version 2 lines ten.  A WARC record needs
more than an ARC record holds, so identifiers, types and digests are made from
it.  An equal archive always gives equal records.

Spark's text writer writes the WARC files: every WARC record ends with two empty
lines' breaks, which serve as the writer's line separator.  Archives are read whole, one
at a time by a task, whether compressed or not, and the records of an archive
pass through in small batches.  So archives should have the usual size of up
to some hundred megabytes.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_engine.llm.staging import staged

#: Bytes of records that are passed on at once.
BATCH_BYTES = 1 << 22
END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Fields between the URL and the length: address, date and type; version 2 adds status, checksum, location, offset and file name.
_ARC_LINE = {
    1: re.compile(rb"(\S.*) (\S+) (\d{14}) (\S+) (\d+)\r?\n"),
    2: re.compile(rb"(\S.*) (\S+) (\d{14}) (\S+) \S+ \S+ \S+ \S+ \S+ (\d+)\r?\n"),
}
_HEADER_END = re.compile(rb"\r?\n\r?\n")
_RECORDS = (
    "record_id string, type string, url string, date string, address string, content_type string, refers_to string, "
    "info_id string, http string, payload_bytes long, payload_digest string, payload binary"
)


def _opened(content: bytes) -> io.BufferedIOBase:
    return gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def digest(payload: bytes) -> str:
    """The payload's SHA-1 as upper-case base 32, as WARC files state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def http_parts(block: bytes) -> tuple[str | None, bytes]:
    """The HTTP header, if the block begins with one, and what follows it."""
    if not block.startswith(b"HTTP/"):
        return None, block
    end = _HEADER_END.search(block)
    return (block[: end.start()].decode("latin-1"), block[end.end() :]) if end else (block.decode("latin-1").rstrip("\r\n"), b"")


def arc_records(name: str, content: bytes) -> Iterator[dict]:
    """The records of an ARC file.  Lines where a header should stand but doesn't are passed over, so damage costs no later record."""
    source, version, info = _opened(content), None, None
    while line := source.readline():
        at = _ARC_LINE[version].fullmatch(line) if version else next(filter(None, (p.fullmatch(line) for p in (_ARC_LINE[2], _ARC_LINE[1]))), None)
        if not at:
            continue
        url, address, date, kind, length = (x.decode("utf-8", "replace") for x in at.groups())
        place = source.tell()
        block = source.read(int(length))
        record = {
            "record_id": f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{place}')}", "url": url, "address": address,
            "date": f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:]}Z", "info_id": info,
        }
        if url.startswith("filedesc:"):
            version = 2 if block.startswith(b"2") else 1
            info, origin = record["record_id"], block.split(b"\n")[0].decode("utf-8", "replace").split(" ", 2)[-1].strip()
            said = f"description: converted from an ARC file of version {version}\r\noperator: {origin}\r\n".encode()
            yield record | {"type": "warcinfo", "url": None, "content_type": "application/warc-fields", "payload": said}
            continue
        http, payload = http_parts(block)
        kind = "application/http; msgtype=response" if http is not None else kind
        yield record | {"type": "resource" if http is None else "response", "content_type": kind, "http": http, "payload": payload}


def warc_records(name: str, content: bytes) -> Iterator[dict]:
    """The records of a WARC file.  A revisit has no payload, but tells the digest of the one it stands for."""
    source = _opened(content)
    while line := source.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := source.readline()).strip():
            field, _, value = line.decode("utf-8", "replace").partition(":")
            fields[field.strip().lower()] = value.strip()
        http, payload = http_parts(source.read(int(fields.get("content-length", 0))))
        kind, said = fields.get("warc-type"), fields.get("warc-payload-digest")
        yield {
            "record_id": fields.get("warc-record-id", "").strip("<>"), "type": kind, "url": fields.get("warc-target-uri"), "date": fields.get("warc-date"),
            "address": fields.get("warc-ip-address"), "content_type": fields.get("content-type"), "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
            "info_id": fields.get("warc-warcinfo-id", "").strip("<>") or None, "http": http, "payload": None if kind == "revisit" else payload,
            "payload_digest": said.partition(":")[2] if kind == "revisit" and said else None,
        }


def _read(spark: SparkSession, path: str, records: Callable[[str, bytes], Iterator[dict]], with_payload: bool) -> DataFrame:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    schema = to_arrow_schema(_parse_datatype_string(_RECORDS))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*batch.columns):
                rows, size = [], 0
                for row in records(name.as_py().rsplit("/", 1)[-1], content.as_py()):
                    payload = row["payload"]
                    if payload is not None:
                        row |= {"payload_bytes": len(payload), "payload_digest": digest(payload), "payload": payload if with_payload else None}
                    rows.append(row)
                    size += len(payload or b"") + 500
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(run, _RECORDS)


def read_arc(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """The records of all ARC files under ``path``, as they will stand in WARC files.

    Columns: ``record_id, type, url, date, address, content_type, refers_to,
    info_id`` (the record that describes the archive), ``http`` (the header of
    a response), ``payload_bytes``, ``payload_digest`` and ``payload``.
    """
    return _read(spark, path, arc_records, with_payload)


def read_warc(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """The records of all WARC files under ``path``, with the columns of ``read_arc``; digests are taken from the payloads read."""
    return _read(spark, path, warc_records, with_payload)


def write_warc(records: DataFrame, path: str) -> None:
    """Writes records with the columns of ``read_arc`` as compressed WARC files; missing values leave their header line out."""

    def line(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    def identifier(name: str) -> Column:
        return F.concat(F.lit("<"), F.col(name), F.lit(">"))

    revisit = F.col("type") == "revisit"
    head = F.coalesce(F.encode(F.concat("http", F.lit(END)), "ISO-8859-1"), F.lit(b""))
    block = F.when(revisit, head).otherwise(F.concat(head, F.coalesce("payload", F.lit(b""))))
    fields = [
        line("WARC-Type", F.col("type")), line("WARC-Record-ID", identifier("record_id")), line("WARC-Date", F.col("date")),
        line("WARC-Target-URI", F.col("url")), line("WARC-IP-Address", F.col("address")), line("WARC-Warcinfo-ID", identifier("info_id")),
        line("WARC-Refers-To", identifier("refers_to")), line("WARC-Profile", F.when(revisit, PROFILE)),
        line("WARC-Payload-Digest", F.when(F.col("type") != "warcinfo", F.concat(F.lit("sha1:"), "payload_digest"))),
        line("Content-Type", F.col("content_type")), line("Content-Length", F.octet_length("block").cast("string")),
    ]
    text = F.concat(F.concat(F.lit("WARC/1.1\r\n"), *fields, F.lit("\r\n")).cast("binary"), F.col("block"))
    rows = records.withColumn("block", block).select(text.cast("string").alias("value"))
    rows.write.option("lineSep", END).option("compression", "gzip").text(path)


def convert(spark: SparkSession, arc_path: str, warc_path: str, rank: Column | None = None) -> None:
    """Writes all ARC files under ``arc_path`` as WARC files under ``warc_path``, each payload once.

    Of responses with equal payloads, the one with the greatest ``rank`` keeps
    it and the others become revisits that refer to it.  ``rank`` may use the
    columns of ``read_arc`` but ``payload``; by default the earliest record
    ranks first.  A null ranks last, and the identifier settles ties.  Empty
    payloads are payloads too.  An archive without records gives none.
    """
    rank = -F.unix_timestamp(F.to_timestamp("date")) if rank is None else rank
    seen = read_arc(spark, arc_path, with_payload=False).where("type = 'response'")
    best = F.max(F.struct(rank.alias("rank"), "record_id")).alias("best")
    repeated = seen.groupBy("payload_digest").agg(best, F.count(F.lit(1)).alias("n")).where("n > 1")
    repeated = staged(repeated.select(F.col("payload_digest").alias("repeated"), F.col("best.record_id").alias("original")), "payloads")
    records = read_arc(spark, arc_path)
    joined = records.join(repeated, (F.col("type") == "response") & (F.col("payload_digest") == F.col("repeated")), "left")
    again = F.col("original") != F.col("record_id")
    columns = {"type": F.when(again, "revisit").otherwise(F.col("type")), "refers_to": F.when(again, F.col("original")), "payload": F.when(again, None).otherwise(F.col("payload"))}
    write_warc(joined.withColumns(columns), warc_path)


def with_originals(records: DataFrame, *columns: str) -> DataFrame:
    """Adds a struct ``original`` to every record: the named columns of the one it refers to, or null."""
    kept = records.where("type = 'response'").select(F.col("record_id").alias("original_id"), F.struct(*columns).alias("original"))
    return records.join(kept, F.col("refers_to") == F.col("original_id"), "left").drop("original_id")
