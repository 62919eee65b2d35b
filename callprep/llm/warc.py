"""Derived WARC records: link metadata and plain text of stored web responses.

For each response two records are built.  A ``metadata`` record lists the page's
title and links; a ``conversion`` record holds its visible text.  Both refer to
the response by its record id, keep its target address and date, and carry the
response's own headers and payload digest, so every derivative can be traced
back and checked.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .html_text import blocks

SCHEMA = """record_id string, warc_type string, refers_to string, target_uri string, date string, content_type string,
source_headers map<string,string>, source_digest string, block_digest string, content_length long, block string"""
COLUMNS = """record_id warc_type refers_to target_uri date content_type source_headers source_digest block_digest
content_length block""".split()
TITLE = re.compile(r"<title[^>]*+>([^<]*+)", re.I)
LINK = re.compile(r"<(a|img|link|script|iframe)\b[^>]*?\b(?:href|src)\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s\"'>]++))", re.I)
CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_http(message: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields (names in lower case, status line as ``status``) and body of an HTTP response."""
    head, gap, body = message.partition(b"\r\n\r\n")
    if not gap or not head.startswith(b"HTTP/"):
        return {}, message
    first, *lines = head.decode("latin-1").split("\r\n")
    fields: dict[str, str] = {"status": first}
    for name, colon, value in (x.partition(":") for x in lines):
        if colon:
            name = name.strip().lower()
            fields[name] = f"{fields[name]}, {value.strip()}" if name in fields else value.strip()
    return fields, body


def decoded(body: bytes, content_type: str) -> str:
    named = CHARSET.search(content_type)
    try:
        return body.decode(named[1] if named else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def visible_text(page: str) -> str:
    return "\n".join(b.text for b in blocks(page) if not b.element.unseen)


def link_metadata(page: str, base: str) -> str:
    """One ``title`` line and one ``outlink`` line per link, in page order."""
    title = TITLE.search(page)
    lines = [f"title: {' '.join(html.unescape(title[1]).split())}"] if title else []
    for tag, *target in LINK.findall(page):
        found = html.unescape("".join(target)).strip()
        try:
            found = urljoin(base, found)
        except ValueError:
            pass  # kept as written: not an address
        lines.append(f"outlink: {' '.join(found.split())} {tag.lower()}")
    return "".join(f"{x}\r\n" for x in lines)


def derive(responses: DataFrame) -> DataFrame:
    """Two rows per response, ``metadata`` and ``conversion``, with the columns of ``SCHEMA``.

    ``responses`` needs ``record_id``, ``target_uri``, ``date`` (text) and
    ``http`` (the stored HTTP message, binary); other columns are ignored.  A
    null or headless message is read as a bare body.  Record ids derive from the
    response's id, so reruns give the same records; repeated responses give
    repeated records.
    """

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for r in batch.itertuples():
                fields, body = split_http(bytes(r.http or b""))
                page, base = decoded(body, fields.get("content-type", "")), r.target_uri or ""
                for kind, form, block in (("metadata", "application/warc-fields", link_metadata(page, base)),
                                          ("conversion", "text/plain; charset=utf-8", visible_text(page))):
                    data = block.encode("utf-8", "replace")
                    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{r.record_id} {kind}")
                    out.append((f"<urn:uuid:{name}>", kind, r.record_id, r.target_uri, r.date, form, fields,
                                digest(body), digest(data), len(data), data.decode()))
            yield pd.DataFrame(out, columns=COLUMNS)

    return responses.select("record_id", "target_uri", "date", "http").mapInPandas(build, SCHEMA)


def write_warc(records: DataFrame, path: str) -> None:
    """Write derived records as WARC/1.1 text files, one per partition."""
    line = lambda name, value: F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))).otherwise("")
    text = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.col("warc_type")), line("WARC-Record-ID", F.col("record_id")),
        line("WARC-Refers-To", F.col("refers_to")), line("WARC-Target-URI", F.col("target_uri")),
        line("WARC-Date", F.col("date")), line("WARC-Block-Digest", F.col("block_digest")),
        line("WARC-Source-Payload-Digest", F.col("source_digest")), line("Content-Type", F.col("content_type")),
        line("Content-Length", F.col("content_length").cast("string")), F.lit("\r\n"), F.col("block"))
    # a record ends with two line ends, which the writer puts after each row
    records.select(text.alias("value")).write.option("lineSep", "\r\n\r\n").text(path)
