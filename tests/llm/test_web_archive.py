"""Records here are made up for the tests."""
import gzip
import hashlib
import json
import zlib

import pytest
import zstandard

from groundwork.llm import web_archive as W


def _response(body, more="", kind="response"):
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nX-A: 1\r\n{more}\r\n".encode() + body
    return (f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Target-URI: http://a/\r\n"
            f"Content-Length: {len(block)}\r\n\r\n").encode() + block + b"\r\n\r\n"


def test_records_link_to_their_source(spark):
    page = "<p>é one</p><p>two".encode()
    rows = [(_response(page), 1), (_response(gzip.compress(page), "Content-Encoding: gzip\r\n"), 1),
            (_response(b"5\r\n<p>on\r\n1\r\ne\r\n0\r\n\r\n", "Transfer-Encoding: chunked\r\n"), 1),
            (_response(b""), 1), (_response(b"x", kind="request"), 1), (None, 1), (b"junk", 1)]
    out = W.build_derivatives(spark.createDataFrame(rows, "record binary, record_id int")).collect()
    assert [r.warc_type for r in out] == ["metadata", "conversion"] * 4
    assert {r.refers_to for r in out} == {"<urn:uuid:1>"}
    contents = [bytes(r.record).partition(b"\r\n\r\n")[2][:-4] for r in out]
    assert [c.decode() for c in contents[1::2]] == ["é one two", "é one two", "one", ""]
    about = json.loads(contents[0])
    assert ["X-A", "1"] in about["headers"]
    assert about["payload_digest"] == "sha256:" + hashlib.sha256(page).hexdigest()
    for r, c in zip(out, contents):
        assert r.block_digest == "sha256:" + hashlib.sha256(c).hexdigest()
        assert f"Content-Length: {len(c)}\r\n".encode() in bytes(r.record)


def _derived(body, content_type="text/html", more="", warc=""):
    block = f"HTTP/1.1 200 OK\r\nContent-Type: {content_type}\r\n{more}\r\n".encode() + body
    found = W.derivatives(f"WARC/1.1\r\nWARC-Type: response\r\n{warc}\r\n".encode() + block)
    parts = {r[2]: r[8].partition(b"\r\n\r\n") for r in found}
    head, _, text = parts.get("conversion", (b"", b"", None))
    return json.loads(parts["metadata"][2]), head, text and text[:-4].decode()


def test_only_text_is_converted():
    about, _, text = _derived(b"\x89PNG\r\n\x1a\n\0\0", "image/png")
    assert (text, about["text"]) == (None, "not text")
    about, _, text = _derived(b"\x0b\x02\x80page\x03", more="Content-Encoding: br\r\n")
    assert (text, about["text"]) == (None, "unknown encoding br")
    assert _derived(b'{"a": 1}', "application/json; charset=utf-8")[2] == '{"a": 1}'
    assert _derived(b"a\0b", "")[2] is None and _derived(b"ab", "")[2] == "ab"


@pytest.mark.parametrize(("name", "pack"), [
    ("gzip", gzip.compress), ("gzip", lambda d: gzip.compress(d[:9]) + gzip.compress(d[9:])),
    ("deflate", zlib.compress), ("deflate", lambda d: zlib.compress(d)[2:-4]),
    ("zstd", zstandard.compress), ("deflate, gzip", lambda d: gzip.compress(zlib.compress(d)))])
def test_content_encodings(name, pack):
    text = " ".join(str(i * i) for i in range(5000))
    about, _, found = _derived(pack(text.encode()), more=f"Content-Encoding: {name}\r\n")
    assert (found, about["text"]) == (text, "whole")


def test_damaged_bodies_keep_what_can_be_read():
    text = " ".join(str(i * i) for i in range(5000))
    packed = gzip.compress(text.encode())
    for body in (packed[:len(packed) // 2], packed[:-8] + b"\0" * 8):
        about, head, found = _derived(body, more="Content-Encoding: gzip\r\n")
        assert about["text"] == "damaged" and b"WARC-Truncated: unspecified" in head
        assert text.startswith(found) and len(found) > len(text) / 3


def test_repeated_headers_are_all_kept():
    about = _derived(b"x", warc="WARC-Concurrent-To: <a>\r\nWARC-Concurrent-To: <b>\r\n")[0]
    assert [v for k, v in about["source"] if k == "WARC-Concurrent-To"] == ["<a>", "<b>"]
