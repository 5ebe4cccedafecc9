"""WARC 1.1 records, each compressed as a separate gzip member to allow random access by offset."""

import hashlib
import uuid
import zlib
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

GZIP_WBITS = 31
LINE_END, BLANK_LINE = b"\r\n", b"\r\n\r\n"
# Values defined by the WARC 1.1 standard.
WARC_VERSION = b"WARC/1.1"
HTTP_RESPONSE_CONTENT_TYPE = "application/http;msgtype=response"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class ArchiveError(ValueError):
    """Raised when a stored record does not match its index entry or its own headers."""


@dataclass(frozen=True)
class WarcRecord:
    headers: Mapping[str, str]
    block: bytes

    @classmethod
    def info(cls, file_name: str, date: str) -> Self:
        """Build the ``warcinfo`` record written at the start of a file."""
        headers = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": make_record_id(file_name),
            "WARC-Date": date,
        }
        headers |= {
            "WARC-Filename": file_name,
            "Content-Type": "application/warc-fields",
        }
        return cls(headers, b"software: fitloom\r\nformat: WARC File Format 1.1\r\n")

    @classmethod
    def capture(cls, page: Mapping, date: str) -> Self:
        """Build a response record with the page's payload, or a revisit record if the page has an ``original``."""
        original = page.get("original")
        headers = {
            "WARC-Type": "revisit" if original else "response",
            "WARC-Record-ID": make_record_id(
                page["id"], page["uri"], page["digest"], date
            ),
            "WARC-Date": date,
            "WARC-Target-URI": page["uri"],
            "WARC-Payload-Digest": f"sha256:{page['digest']}",
            "Content-Type": HTTP_RESPONSE_CONTENT_TYPE,
        }
        if page["id"] is not None:
            headers["WARC-Page-ID"] = page["id"]
        if original:
            headers["WARC-Profile"] = REVISIT_PROFILE
            headers["WARC-Refers-To"] = make_record_id(
                original["id"], original["uri"], page["digest"], date
            )
            headers["WARC-Refers-To-Target-URI"] = original["uri"]
            headers["WARC-Refers-To-Date"] = date
        http_headers = {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": page["size"],
        }
        return cls(
            headers,
            _format_header_block(b"HTTP/1.1 200 OK", http_headers)
            + page.get("payload", b""),
        )

    @classmethod
    def decompress(cls, gzip_member: bytes) -> Self:
        try:
            header_block, _, body = zlib.decompress(gzip_member, GZIP_WBITS).partition(
                BLANK_LINE
            )
        except zlib.error as error:
            raise ArchiveError("a record is not a whole gzip member") from error
        version, *header_lines = header_block.split(LINE_END)
        headers = dict(line.decode().partition(": ")[::2] for line in header_lines)
        if (
            version != WARC_VERSION
            or body[int(headers["Content-Length"]) :] != BLANK_LINE
        ):
            raise ArchiveError(
                "a record does not have the form or length that it declares"
            )
        return cls(headers, body.removesuffix(BLANK_LINE))

    def compress(self) -> bytes:
        header_block = _format_header_block(
            WARC_VERSION, {**self.headers, "Content-Length": len(self.block)}
        )
        return zlib.compress(header_block + self.block + BLANK_LINE, wbits=GZIP_WBITS)

    @property
    def page_id(self) -> int | None:
        return (
            int(self.headers["WARC-Page-ID"])
            if "WARC-Page-ID" in self.headers
            else None
        )

    def payload_for(self, capture: Self) -> bytes:
        """Return this response's payload, verified against the digest in ``capture`` (this record or its revisit)."""
        payload = self.block.partition(BLANK_LINE)[2]
        if (
            f"sha256:{hashlib.sha256(payload).hexdigest()}"
            != capture.headers["WARC-Payload-Digest"]
        ):
            raise ArchiveError(
                f"the payload of {capture.headers['WARC-Record-ID']} does not match its digest"
            )
        return payload


def make_record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _format_header_block(first_line: bytes, fields: Mapping[str, object]) -> bytes:
    return (
        LINE_END.join(
            [
                first_line,
                *(f"{name}: {value}".encode() for name, value in fields.items()),
            ]
        )
        + BLANK_LINE
    )
