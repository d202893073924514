"""Derivatives of web archives: from each WARC response a metadata and a plain-text record.

Both point at the response they came from (``WARC-Refers-To``), keep its address and date, and carry
digests. The metadata record lists the source's headers and digests as JSON, and says whether its text
was converted; the conversion record holds the page as text. Bodies that are not text, or whose
encoding can't be undone here, have no conversion record. Record ids follow from the response's id, so a rerun gives the same.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from groundwork.llm.page_text import page_parts

_SCHEMA = ("record_id string, refers_to string, warc_type string, target_uri string, "
           "warc_date string, content_type string, block_digest string, source_digest string, "
           "record binary")
_GZIP = 16 + zlib.MAX_WBITS
_TEXT_MEDIA = re.compile(r"text/.+|application/(?:xml|json|javascript|.+\+xml|.+\+json)")
_NAMES = [c.split()[0] for c in _SCHEMA.split(", ")]


def _fields(lines: bytes) -> tuple[str, list[tuple[str, str]]]:
    """First line and named fields of a header block; continued lines are joined."""
    first, *rest = re.sub(rb"\r?\n[ \t]+", b" ", lines).splitlines() or [b""]
    pairs = [line.decode("utf-8", "replace").partition(":") for line in rest if b":" in line]
    return first.decode("utf-8", "replace"), [(k.strip(), v.strip()) for k, _, v in pairs]


def _split(data: bytes) -> tuple[bytes, bytes]:
    """Header lines and what follows the blank line."""
    m = re.search(rb"\r?\n\r?\n", data)
    return (data[:m.start()], data[m.end():]) if m else (data, b"")


def _unchunked(payload: bytes) -> bytes:
    """The chunks of a transfer, joined; what follows a broken chunk size is left out."""
    parts, at, size = [], 0, re.compile(rb"[\r\n]*([0-9a-fA-F]+)[^\n]*\n")
    while (m := size.match(payload, at)) and (n := int(m[1], 16)):
        parts.append(payload[m.end():m.end() + n])
        at = m.end() + n
    return b"".join(parts)


def _inflated(data: bytes, wbits: int, step: int = 4096) -> tuple[bytes, bool]:
    """What can be decompressed, and whether that is all; gzip files may follow one another."""
    parts, rest = [], data
    while rest:
        stream = zlib.decompressobj(wbits)
        for at in range(0, len(rest), step):
            try:
                parts.append(stream.decompress(rest[at:at + step]))
            except zlib.error:  # byte by byte, all that precedes the damaged place can be read
                return _inflated(data, wbits, 1) if step > 1 else (b"".join(parts), False)
            if stream.eof:
                break
        if not stream.eof:
            return b"".join(parts), False
        rest = stream.unused_data + rest[at + step:]
        if wbits != _GZIP or not rest.startswith(b"\x1f\x8b"):
            break
    return b"".join(parts), True


def _decoded(payload: bytes, encoding: str) -> tuple[bytes, bool] | None:
    """A body without one content encoding and whether it is whole; None for unknown encodings."""
    if encoding in ("", "identity"):
        return payload, True
    if encoding in ("gzip", "x-gzip"):
        return _inflated(payload, _GZIP)
    if encoding == "deflate":  # with a zlib header by the standard, often without one in practice
        wrapped = payload[:1] == b"\x78" and int.from_bytes(payload[:2], "big") % 31 == 0
        return _inflated(payload, zlib.MAX_WBITS if wrapped else -zlib.MAX_WBITS)
    if encoding == "zstd":
        stream, parts = zstandard.ZstdDecompressor().decompressobj(), []
        try:
            for at in range(0, len(payload), 4096):
                parts.append(stream.decompress(payload[at:at + 4096]))
                if stream.eof:
                    break
        except zstandard.ZstdError:
            return b"".join(parts), False
        return b"".join(parts), stream.eof or not payload
    return None


def _text(payload: bytes, headers: dict[str, str]) -> tuple[str | None, str]:
    """The text of an HTTP body, None if it has none, and in a word what became of the body."""
    if "chunked" in headers.get("transfer-encoding", "").lower():
        payload = _unchunked(payload)
    whole = True
    for encoding in reversed(headers.get("content-encoding", "").lower().split(",")):
        result = _decoded(payload, encoding.strip())
        if result is None:
            return None, f"unknown encoding {encoding.strip()}"
        payload, whole = result[0], whole and result[1]
    media = headers.get("content-type", "").partition(";")[0].strip().lower()
    if not _TEXT_MEDIA.fullmatch(media) if media else b"\0" in payload:
        return None, "not text"
    charset = re.search(r"charset=[\"']?([\w.:-]+)", headers.get("content-type", ""), re.I)
    try:
        text = payload.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        text = payload.decode("utf-8", "replace")
    return text, "whole" if whole else "damaged"


def _digest(data: bytes) -> str:
    return "sha256:" + hashlib.sha256(data).hexdigest()


def derivatives(record: bytes) -> list[tuple]:
    """Metadata and conversion record of one response record; none for other records."""
    head, rest = _split(record)
    version, fields = _fields(head)
    source = {k.lower(): v for k, v in fields}
    if not version.startswith("WARC/") or source.get("warc-type", "").lower() != "response":
        return []
    length = source.get("content-length", "")
    block = rest[:int(length)] if length.isdigit() else rest
    http, payload = _split(block)
    status, headers = _fields(http)
    text, outcome = _text(payload, {k.lower(): v for k, v in headers})
    if text and re.search(r"<[a-zA-Z!/]", text):
        text = "\n".join(filter(None, page_parts(text)))
    origin = source.get("warc-record-id", "")
    digest = source.get("warc-payload-digest") or _digest(payload)
    about = {"source": fields, "status": status, "headers": headers, "payload_digest": digest,
             "payload_length": len(payload), "text": outcome}
    derived = [("metadata", "application/json", json.dumps(about, ensure_ascii=False).encode())]
    if text is not None:
        derived.append(("conversion", "text/plain; charset=utf-8", text.encode("utf-8", "replace")))
    out = []
    for kind, content_type, data in derived:
        name = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{origin} {digest} {kind}')}>"
        lines = {"WARC-Type": kind, "WARC-Record-ID": name, "WARC-Refers-To": origin,
                 "WARC-Target-URI": source.get("warc-target-uri", ""),
                 "WARC-Date": source.get("warc-date", ""), "WARC-Block-Digest": _digest(data),
                 "WARC-Truncated": "unspecified" if (kind, outcome) == ("conversion", "damaged") else "",
                 "Content-Type": content_type, "Content-Length": str(len(data))}
        written = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in lines.items() if v) + "\r\n"
        out.append((name, origin, kind, lines["WARC-Target-URI"], lines["WARC-Date"], content_type,
                    lines["WARC-Block-Digest"], digest, written.encode() + data + b"\r\n\r\n"))
    return out


def build_derivatives(records: DataFrame) -> DataFrame:
    """A metadata and a conversion record for every response in ``records`` (column ``record``, one WARC record).

    Returns their ids, links, digests and the complete records, ready to be written one after the
    other. Null, broken and other kinds of records have no derivatives. A response with an empty
    body has an empty conversion record, one whose body isn't text has none, and one whose body is
    damaged keeps what can be read and is marked as truncated. Repeated responses give repeated, equal records.
    """

    def derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = [r for x in batch["record"].slice(at, 500) for r in derivatives(x.as_py() or b"")]
                columns = list(zip(*rows, strict=True)) or [()] * len(_NAMES)
                types = [pa.string()] * (len(_NAMES) - 1) + [pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=_NAMES)

    return records.select("record").mapInArrow(derive, _SCHEMA)
