"""WARC archives: a distributed writer and a reader that salvages damaged files.

Each record is a gzip member of its own.  The reader checks each member and
record; where a check fails it looks for the next member or version line that
does hold a record, goes on from there, and logs the bytes in between.  Sound
records of a damaged member with several are kept.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import attach_groups, stored

REVISIT_BYTES = 1000     # smaller payloads are stored again instead of pointing to an equal one
FILE_RECORDS = 50_000
STEP_BYTES = 1 << 14      # unpacked at a time, so that a small member costs no more than its own size
_MEMBER = b"\x1f\x8b\x08"
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_EMPTY_MEMBER = zlib.compressobj(6, zlib.DEFLATED, 31).flush()

RECORD_SCHEMA = ("file string, start long, stop long, type string, record_id string, uri string, "
                 "refers_to string, payload_length long, payload_sha1 string, payload binary, problem string")


def record_bytes(record_id: str, uri: str, date: str, payload: bytes, sha1_hex: str, refers_to: str | None) -> bytes:
    """One uncompressed record: a response with its payload, or a revisit that names another record.

    ``WARC-Payload-Length`` is an extension field, which keeps the length of a revisit's payload.
    """
    block = b"" if refers_to else payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>",
             f"WARC-Date: {date}", f"WARC-Target-URI: {uri}",
             f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(sha1_hex)).decode()}",
             f"WARC-Payload-Length: {len(payload)}"]
    if refers_to:
        lines += [f"WARC-Refers-To: <{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += [f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def _member(record: bytes) -> bytes:
    """A gzip member that ends with a zero byte, less that byte.

    Members end with their length, whose last byte is zero below 16 MB; after
    longer ones an empty member follows.
    """
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    packed = packer.compress(record) + packer.flush()
    return (packed if not packed[-1] else packed + _EMPTY_MEMBER)[:-1]


def write_warc(pages: DataFrame, path: str, id_col: str = "page_id", uri_col: str = "url", payload_col: str = "html",
               date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` to new files under ``path``.

    A payload is the column's text in UTF-8; null counts as empty.  Of equal
    payloads of ``REVISIT_BYTES`` or more, the row with the largest id is
    stored and the others revisit it.  Record ids are ``urn:page:<id>``.  Line
    ends and other control characters in a uri become spaces; a null uri is
    written as empty.  An id may come with several payloads; each is a record of its
    own.  Rows with a null id all count as different pages and
    are stored in full.  Spark's text writer puts the finished members into the files, with
    their last byte as its line separator.
    """
    html = F.coalesce(F.col(payload_col).cast("string"), F.lit(""))
    rows = stored(pages.filter(F.octet_length(html) >= REVISIT_BYTES).select(
        F.col(id_col).alias("id"), F.unhex(F.sha1(html.cast("binary"))).alias("digest")), "payload-digests")
    groups = stored(rows.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
                    .filter("n > 1"), "equal-payloads")
    revisits = stored(attach_groups(rows, groups, "digest", "n", rows.count())
                      .filter("id < refers_to").select("id", F.lower(F.hex("digest")).alias("sha1"), "refers_to").distinct(), "revisits")
    source = pages.select(F.col(id_col).alias("id"),
                          F.regexp_replace(F.coalesce(F.col(uri_col).cast("string"), F.lit("")), r"\p{Cntrl}", " ").alias("uri"),
                          html.cast("binary").alias("payload"), F.sha1(html.cast("binary")).alias("sha1"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_member(record_bytes(f"urn:page:{r['id']}", r["uri"], date, r["payload"], r["sha1"],
                                          None if r["refers_to"] is None else f"urn:page:{r['refers_to']}"))
                     for r in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["member"])

    (source.join(revisits, ["id", "sha1"], "left").mapInArrow(pack, "member binary")
     .select(F.col("member").cast("string").alias("value"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", FILE_RECORDS).text(path))


def _record(data: bytes, at: int) -> tuple[int, dict] | str:
    """The record at ``at`` of uncompressed bytes and its end, or what is wrong with it."""
    if not _VERSION.match(data, at):
        return "no version line"
    head = data.find(b"\r\n\r\n", at)
    if head < 0:
        return "unfinished header"
    fields = {}
    for line in data[at:head].split(b"\r\n")[1:]:
        name, _, value = line.partition(b":")
        fields[name.strip().lower().decode("latin-1")] = value.strip().decode("utf-8", "replace")
    if not fields.get("content-length", "").isdigit():
        return "no content length"
    stop = head + 4 + int(fields["content-length"])
    if data[stop:stop + 4] != b"\r\n\r\n":
        return "record doesn't end where its length says"
    payload = data[head + 4:stop]
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if fields.get("warc-type") != "revisit":
        own = hashlib.sha1(payload).digest()
        if len(digest) == 32 and base64.b32encode(own).decode() != digest:
            return "payload doesn't have its digest"
        sha1 = own.hex()
    else:
        sha1 = base64.b32decode(digest).hex() if re.fullmatch("[A-Z2-7]{32}", digest) else None
    length = fields.get("warc-payload-length", "")
    return stop + 4, {
        "type": fields.get("warc-type"), "record_id": fields.get("warc-record-id", "").strip("<>"),
        "uri": fields.get("warc-target-uri"), "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "payload_length": int(length) if length.isdigit() else len(payload), "payload_sha1": sha1, "payload": payload}


def _unpacked(data: bytes, at: int) -> tuple[bytes, int, str]:
    """What the gzip member at ``at`` holds up to any damage, how far it was read, and what is wrong with it."""
    unpacker, parts, step = zlib.decompressobj(31), [], STEP_BYTES
    while step and at < len(data):
        # A call that fails loses all that it unpacked, so ever smaller steps lead up to the damage.
        before = unpacker.copy()
        try:
            parts.append(unpacker.decompress(data[at:at + step]))
        except zlib.error:
            unpacker, step = before, step >> 4
            continue
        at = min(at + step, len(data)) - len(unpacker.unused_data)
        if unpacker.eof:
            return b"".join(parts), at, ""
    if step:
        return b"".join(parts), at, "unfinished member"
    return b"".join(parts), min(at, len(data)), "member fails its check"


def _pieces(plain: bytes) -> Iterator[dict | str]:
    """The sound records of unpacked bytes, and for each gap what is wrong and where."""
    at, gap, why = 0, None, ""
    while at < len(plain) or gap is not None:
        record = _record(plain, at) if at < len(plain) else None
        if isinstance(record, str):
            if gap is None:
                gap, why = at, record
            line = _VERSION.search(plain, at + 1)
            at = line.start() if line else len(plain)
            continue
        if gap is not None:
            yield f"{why} (unpacked bytes {gap} to {at} of the member)"
            gap = None
        if record:
            yield record[1]
            at = record[0]


def salvage(data: bytes) -> Iterator[dict]:
    """All sound records of an archive, compressed or not, and a row for each quarantined gap.

    Rows have ``start`` and ``stop``, byte positions in the archive; gaps have
    a ``problem`` and nothing else.  Records and gaps inside a gzip member have the member's
    positions.  If a member fails its check although all its records pass theirs, a
    single record is quarantined; several are kept, with a row for the problem.
    Salvage never gives up before the end.
    """
    at, gap, problem = 0, None, ""
    while at < len(data):
        found, gaps, stop = [], [], at
        if data.startswith(_MEMBER, at):
            plain, stop, why = _unpacked(data, at)
            for piece in _pieces(plain):
                (gaps if isinstance(piece, str) else found).append(piece)
            if why and not gaps:
                found, gaps = found if len(found) > 1 else [], [why]
            sound = bool(found) or not gaps
            if sound and why:
                # The damage may have hidden where the member ends.
                member, line = data.find(_MEMBER, at + 1), _VERSION.search(data, stop)
                stop = min(member if member > 0 else len(data), line.start() if line else len(data))
            why = why or "".join(gaps[:1])
        else:
            record = _record(data, at)
            sound = not isinstance(record, str)
            if sound:
                stop, found = record[0], [record[1]]
            else:
                why = record
        if sound:
            if gap is not None:
                yield {"start": gap, "stop": at, "problem": problem}
                gap = None
            for record in found:
                yield {"start": at, "stop": stop, **record}
            for inside in gaps:
                yield {"start": at, "stop": stop, "problem": inside}
            at = stop
            continue
        if gap is None:
            gap, problem = at, why
        member, line = data.find(_MEMBER, at + 1), _VERSION.search(data, at + 1)
        at = min(member if member > 0 else len(data), line.start() if line else len(data))
    if gap is not None:
        yield {"start": gap, "stop": len(data), "problem": problem}


def read_warc(spark, path: str) -> DataFrame:
    """Read all archives under ``path``, one row per record or quarantined gap (``problem`` not null).

    Each file is read by one task, so archives should stay below some hundred
    megabytes, as those of ``write_warc`` do.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    schema = T.StructType.fromDDL(RECORD_SCHEMA)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema
        kinds = to_arrow_schema(schema)
        for batch in batches:
            for file, data in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows, held = [], 0
                for row in salvage(data.as_py()):
                    rows.append({"file": file, **row})
                    held += len(row.get("payload", b""))
                    if held > 16 << 20:
                        yield pa.RecordBatch.from_pylist(rows, kinds)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, kinds)

    return files.mapInArrow(read, schema)
