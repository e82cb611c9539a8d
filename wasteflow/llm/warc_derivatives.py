"""Derive metadata and plain-text records from archived web responses.

Web archives keep each response of a crawl as a WARC record. From it two
smaller records are built: ``metadata`` with the page's title, links and
headers as JSON, and ``conversion`` with its plain text. Both refer to the
response, so that a text can be traced to the page it came from.
"""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns of a response: its WARC headers, its HTTP header block and its body.
RESPONSE_COLUMNS = ("record_id", "target_uri", "date", "http_headers", "body")
RECORDS = (
    "refers_to string, warc_type string, record_id string, concurrent_to string, target_uri string, date string,"
    " content_type string, content_length bigint, block_digest string, source_payload_digest string,"
    " source_headers map<string,string>, header string, block string"
)
ROWS = 200

_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
# Pages may leave out </head>, <body> or both. Searched once the elements above are gone, as scripts can hold such tags.
_HEAD = re.compile(r"<head\b.*?(?:</head\s*>|(?=<body\b))", re.S | re.I)
_BREAK = re.compile(r"<(?:/?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|article|section|nav|header|footer|blockquote|pre|title)\b)[^>]*>", re.I)
_TAG = re.compile(r"<[/!?a-zA-Z][^>]*>")
_TITLE = re.compile(r"<title[^>]*>(.*?)</title", re.S | re.I)
_LINK = re.compile(r"""<a\s[^>]*?href\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_LANGUAGE = re.compile(r"""<html\s[^>]*?lang\s*=\s*["']?([A-Za-z-]+)""", re.I)
_BLANKS = re.compile(r"[^\S\n]+")
_LINES = re.compile(r"\s*\n\s*")


def plain_text(body: str) -> str:
    """Visible text of a page, a line for each block element."""
    shown = _HEAD.sub("", _HIDDEN.sub("", body), count=1)
    text = _TAG.sub("", _BREAK.sub("\n", shown))
    return _LINES.sub("\n", _BLANKS.sub(" ", html.unescape(text))).strip()


def page_metadata(body: str, headers: dict[str, str]) -> dict:
    title, language = _TITLE.search(body), _LANGUAGE.search(body)
    return {
        "http-headers": headers,
        "title": " ".join(html.unescape(title[1]).split()) if title else None,
        "language": language[1] if language else None,
        "links": [html.unescape(next(x for x in m.groups() if x is not None)) for m in _LINK.finditer(body)],
    }


def header_fields(block: str) -> dict[str, str]:
    """Fields of an HTTP header block with lower-case names; repeated ones are joined by commas."""
    fields: dict[str, str] = {}
    for line in block.splitlines()[1:]:
        name, colon, value = line.partition(":")
        if colon:
            name = name.strip().lower()
            fields[name] = f"{fields[name]}, {value.strip()}" if name in fields else value.strip()
    return fields


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _identifier(refers_to: str, kind: str) -> str:
    """The same identifier each time a record is derived again."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{refers_to} {kind}')}>"


def _record(kind: str, other: str, source: dict, block: str, content_type: str, headers: dict[str, str], payload: str) -> dict:
    data, refers_to = block.encode("utf-8", "replace"), source["record_id"] or ""
    record = {
        "refers_to": source["record_id"], "warc_type": kind, "record_id": _identifier(refers_to, kind), "concurrent_to": _identifier(refers_to, other),
        "target_uri": source["target_uri"], "date": source["date"], "content_type": content_type, "content_length": len(data),
        "block_digest": digest(data), "source_payload_digest": payload, "source_headers": list(headers.items()), "block": block,
    }
    fields = {
        "WARC-Type": kind, "WARC-Record-ID": record["record_id"], "WARC-Refers-To": record["refers_to"], "WARC-Concurrent-To": record["concurrent_to"],
        "WARC-Target-URI": record["target_uri"], "WARC-Date": record["date"], "WARC-Block-Digest": record["block_digest"],
        "Content-Type": content_type, "Content-Length": len(data),
    }
    # A line break inside a value would end its field.
    record["header"] = "WARC/1.1\r\n" + "".join(f"{k}: {' '.join(str(v).split())}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    return record


def derive(response: dict) -> list[dict]:
    """The metadata and the conversion record of a response."""
    body, headers = response["body"] or "", header_fields(response["http_headers"] or "")
    payload = digest(body.encode("utf-8", "replace"))
    metadata = json.dumps(page_metadata(body, headers), ensure_ascii=False)
    return [
        _record("metadata", "conversion", response, metadata, "application/json", headers, payload),
        _record("conversion", "metadata", response, plain_text(body), "text/plain; charset=utf-8", headers, payload),
    ]


def build_derivatives(responses: DataFrame) -> DataFrame:
    """Two records for every response, linked to it and to each other.

    ``responses`` has the columns RESPONSE_COLUMNS; others are ignored. The
    result has the fields of each record as columns; ``header`` followed by
    ``block`` and two line breaks is the record as a WARC file holds it. A
    response without a body gives records with an empty text, and one without
    an identifier gives records that refer to nothing. Repeated responses give
    repeated records with the same identifiers.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    schema = to_arrow_schema(_parse_datatype_string(RECORDS))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, ROWS):
                records = [r for response in batch.slice(row, ROWS).to_pylist() for r in derive(response)]
                yield pa.RecordBatch.from_pylist(records, schema=schema)

    return responses.select(*(F.col(c).cast("string") for c in RESPONSE_COLUMNS)).mapInArrow(build, RECORDS)


def write_records(records: DataFrame, path: str) -> None:
    """Write records as WARC text, a folder for each type; files can be joined in any order."""
    joined = F.concat("header", "block").alias("value")
    # A record ends with two line breaks, which Spark writes after each value.
    records.select(joined, "warc_type").write.partitionBy("warc_type").option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
