"""Derive metadata and plain-text records from WARC responses."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordlens.llm.html_tree import read_page

_CHARSET = re.compile(rb"charset\s*=\s*[\"']?([\w-]+)", re.I)
_RESULT = (
    "array<struct<warc_type:string,record_id:string,refers_to:string,target_uri:string,date:string,"
    "headers:map<string,string>,payload_digest:string,digest_matches:boolean,block:string,record:binary>>"
)


def parse_headers(head: bytes) -> tuple[str, dict[str, str]]:
    """First line and named fields; folded lines are joined, a repeated field
    keeps all values, separated by commas."""
    first, *lines = re.sub(rb"\r?\n[ \t]+", b" ", head).decode("utf-8", "replace").splitlines() or [""]
    fields: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if colon:
            name = name.strip().lower()
            fields[name] = f"{fields[name]}, {value.strip()}" if name in fields else value.strip()
    return first, fields


def _split(data: bytes) -> tuple[bytes, bytes]:
    head, _, body = data.partition(b"\r\n\r\n")
    return head, body


def _dechunked(body: bytes) -> bytes:
    out, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        try:
            size = int(body[at:end].split(b";")[0], 16)
        except ValueError:
            return body
        if size == 0:
            break
        out.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size
    return b"".join(out)


def _decoded(body: bytes, http: dict[str, str]) -> str:
    """The page as text, after transfer and content encodings.  Content that is
    no text, is damaged, or has an encoding without a decoder here gives none."""
    kind = http.get("content-type", "").split(";")[0].strip().lower()
    if kind and not (kind.startswith("text/") or re.search(r"html|xml|json", kind)):
        return ""
    if "chunked" in http.get("transfer-encoding", "").lower():
        body = _dechunked(body)
    try:
        # the encoding applied last comes off first
        for encoding in reversed(re.findall(r"[^\s,]+", http.get("content-encoding", "").lower())):
            if encoding in ("gzip", "x-gzip"):
                body = gzip.decompress(body)
            elif encoding == "deflate":
                # some servers leave out the header of the compressed data
                body = zlib.decompress(body, zlib.MAX_WBITS if body[:1] == b"\x78" else -zlib.MAX_WBITS)
            elif encoding != "identity":
                return ""
    except (OSError, EOFError, zlib.error):
        return ""
    named = _CHARSET.search(http.get("content-type", "").encode()) or _CHARSET.search(body[:2048])
    try:
        return body.decode(named[1].decode() if named else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def _matches(digest: str | None, body: bytes) -> bool | None:
    """Whether a stated digest (hexadecimal, or base 32 as for SHA-1) is right."""
    method, _, value = (digest or "").partition(":")
    if method.lower() not in ("sha1", "sha256", "md5"):
        return None
    found = hashlib.new(method.lower(), body)
    return value.lower() == found.hexdigest() or value.upper() == base64.b32encode(found.digest()).decode()


def _record(kind: str, source: dict[str, str], content_type: str, block: str) -> tuple[str, bytes]:
    """Id and bytes of a record that refers to its source.  The id follows from
    the source's, so a repeated task writes the same record."""
    data, refers_to = block.encode(), source.get("warc-record-id", "")
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {refers_to}')}>"
    fields = {
        "WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Refers-To": refers_to, "WARC-Target-URI": source.get("warc-target-uri", ""),
        "WARC-Date": source.get("warc-date", ""), "WARC-Block-Digest": f"sha256:{hashlib.sha256(data).hexdigest()}",
        "Content-Type": content_type, "Content-Length": str(len(data)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v)
    return record_id, f"WARC/1.0\r\n{head}\r\n".encode() + data + b"\r\n\r\n"


def derive(record: bytes | None) -> list[dict]:
    """The metadata and the conversion record of one response record; nothing
    for other records, NULL and what is not a WARC record."""
    version, source = parse_headers(_split(record or b"")[0])
    if not version.startswith("WARC/") or source.get("warc-type") != "response":
        return []
    content = _split(record)[1]
    if source.get("content-length", "").isdigit():
        content = content[: int(source["content-length"])]
    head, body = _split(content)
    status, http = parse_headers(head)
    digest = source.get("warc-payload-digest")
    matches = _matches(digest, body)
    text = "\n".join(words for _, words in read_page(_decoded(body, http)).blocks)
    fields = [("http-status", status), ("source-payload-digest", digest), ("source-block-digest", source.get("warc-block-digest"))]
    about = "".join(f"{k}: {v}\r\n" for k, v in [*fields, *((f"http-{k}", v) for k, v in http.items())] if v)
    out = []
    for kind, content_type, block in (("metadata", "application/warc-fields", about), ("conversion", "text/plain", text)):
        record_id, data = _record(kind, source, content_type, block)
        out.append({
            "warc_type": kind, "record_id": record_id, "refers_to": source.get("warc-record-id"), "target_uri": source.get("warc-target-uri"),
            "date": source.get("warc-date"), "headers": http, "payload_digest": digest, "digest_matches": matches, "block": block, "record": data,
        })
    return out


def derivatives(responses: DataFrame, record: str = "record") -> DataFrame:
    """Two linked records for each response in the binary column ``record``.

    All other columns are kept, followed by ``warc_type``, ``record_id``,
    ``refers_to`` (the response's id), ``target_uri``, ``date``, ``headers``
    (of the HTTP response), ``payload_digest`` (as stated by the source),
    ``digest_matches`` (NULL if it cannot be checked), ``block`` (fields or
    plain text) and ``derived``, the whole record ready to be written.  A given
    column with one of these names is returned with ``source_`` before it.
    """

    @F.pandas_udf(_RESULT)
    def derived(records: pd.Series) -> pd.Series:
        return records.map(derive)

    names = ["warc_type", "record_id", "refers_to", "target_uri", "date", "headers", "payload_digest", "digest_matches", "block"]
    taken = {*names, "derived"}
    others = [F.col(f"`{c}`").alias(f"source_{c}" if c.lower() in taken else c) for c in responses.columns if c != record]
    found = responses.select(F.struct(*others or [F.lit(0)]).alias("given"), F.explode(derived(record)).alias("found"))
    kept = ["given.*"] if others else []
    return found.select(*kept, *[F.col(f"found.{n}").alias(n) for n in names], F.col("found.record").alias("derived"))
