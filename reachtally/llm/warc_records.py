"""Serialize and parse WARC 1.1 response and revisit records (ISO 28500), one gzip member each."""

import base64
import gzip
import hashlib
import string
from dataclasses import dataclass
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}"
)


class CorruptRecordError(ValueError):
    """Raised when a record's content does not match its header."""


@dataclass(frozen=True)
class Record:
    """A parsed WARC record: its header `fields` and the HTTP body as `payload`."""

    fields: dict[str, str]
    payload: bytes

    @classmethod
    def parse(cls, member: bytes) -> "Record":
        """Parse a record from a gzip member.

        Raises:
            CorruptRecordError: if the member is not a complete WARC 1.1 record.
        """
        header, _, body = gzip.decompress(member).partition(_BLANK_LINE)
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.partition(": ")[::2] for line in lines)
        length = int(fields.get("Content-Length", 0))
        if version != _VERSION or body[length:] != _BLANK_LINE:
            raise CorruptRecordError(f"not a whole {_VERSION} record: {header[:80]!r}")
        return cls(fields, body[:length].partition(_BLANK_LINE)[2])

    def checked_digest(self, payload: bytes) -> str:
        """Verify the full `payload` against this record's header and return its SHA-1 hex digest.

        Raises:
            CorruptRecordError: if the digest does not match `WARC-Payload-Digest`.
        """
        digest = hashlib.sha1(payload).digest()
        if self.fields["WARC-Payload-Digest"] != _format_digest(digest):
            raise CorruptRecordError(
                f"{self.fields['WARC-Record-ID']} does not match its payload"
            )
        return digest.hex()


def serialize_record(
    page_id: int,
    url: str | None,
    payload: bytes,
    date: str,
    refers_to: tuple[int, str | None] | None = None,
) -> bytes:
    """Serialize a response, or a revisit if `refers_to` gives the original page's id and URL."""
    block = (
        _HTTP_HEAD.format(len(payload)).encode()
        + _BLANK_LINE
        + (b"" if refers_to else payload)
    )
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": _record_id(page_id, url, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(url),
        "WARC-Payload-Digest": _format_digest(hashlib.sha1(payload).digest()),
        "Page-ID": page_id,
    }
    if refers_to:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(*refers_to, date),
            "WARC-Refers-To-Target-URI": _target_uri(refers_to[1]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": refers_to[0],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [_VERSION, *(f"{name}: {value}" for name, value in fields.items())]
    )
    return gzip.compress(
        header.encode() + _BLANK_LINE + block + _BLANK_LINE, 3, mtime=0
    )


def _target_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _record_id(page_id: int, url: str | None, date: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{url} {date} {page_id}').urn}>"


def _format_digest(digest: bytes) -> str:
    return f"sha1:{base64.b32encode(digest).decode()}"
