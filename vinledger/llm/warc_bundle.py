"""WARC records of web pages, and the seekable Zstandard bundles that hold them.

A bundle is a row of independent frames, each holding whole records, so one record
is read by decompressing one frame.  Two skippable frames end it: an index that maps
each record's id to its frame and its place there, and the seek table, which lists the
compressed and plain size of every frame before it.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import quote

import zstandard

INDEX_MAGIC, TABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END = b"\r\n\r\n"


@dataclass(frozen=True)
class Page:
    """One page as it is written to or read from a record.

    ``copy_of`` names the page whose record holds the payload; ``payload`` is then
    None in what is read.  ``digest`` is the SHA-1 of the payload in base32.
    """
    page_id: int | None
    url: str | None
    digest: str
    size: int
    payload: bytes | None
    copy_of: int | None = None


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_number(identifier: str) -> int | None:
    number = identifier.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def to_record(page: Page, date: str) -> bytes:
    """The page's WARC record; control characters of its URL are percent-encoded."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page.size}".encode() + END
    block = http + (page.payload if page.copy_of is None else b"")
    fields = {"WARC-Type": "response" if page.copy_of is None else "revisit",
              "WARC-Record-ID": record_id(page.page_id),
              "WARC-Date": date,
              "WARC-Payload-Digest": f"sha1:{page.digest}",
              "Content-Type": "application/http; msgtype=response",
              "Content-Length": str(len(block))}
    if page.url is not None:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7F]", lambda c: quote(c[0]), page.url)
    if page.copy_of is not None:
        fields |= {"WARC-Profile": REVISIT, "WARC-Refers-To": record_id(page.copy_of)}
    head = "".join(f"\r\n{name}: {value}" for name, value in fields.items())
    return b"WARC/1.1" + head.encode() + END + block + END


def header_fields(head: bytes) -> dict[str, str]:
    """Fields of a WARC or HTTP header, without its first line."""
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def from_record(record: bytes) -> Page:
    """The page of a record; one whose payload doesn't fit its digest raises a ``ValueError``."""
    head, rest = record.split(END, 1)
    fields = header_fields(head)
    http, payload = rest[:int(fields["Content-Length"])].split(END, 1)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    copy_of = fields.get("WARC-Refers-To")
    if copy_of is None and base32_sha1(payload) != digest:
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    return Page(page_number(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), digest,
                int(header_fields(http)["Content-Length"]), payload if copy_of is None else None,
                None if copy_of is None else page_number(copy_of))


class Place(NamedTuple):
    """Where a record lies: its frame, and its first byte and length in the plain frame."""
    page_id: int | None
    frame: int
    offset: int
    length: int


class BundleWriter:
    """Collects records into frames of about ``frame_bytes`` each."""

    def __init__(self, frame_bytes: int):
        self.frame_bytes = frame_bytes
        self.frames: list[bytes] = []
        self.sizes: list[tuple[int, int]] = []
        self.places: list[Place] = []
        self.open: list[bytes] = []
        self.open_size = self.size = 0

    def add(self, page_id: int | None, record: bytes) -> None:
        self.places.append(Place(page_id, len(self.frames), self.open_size, len(record)))
        self.open.append(record)
        self.open_size += len(record)
        if self.open_size >= self.frame_bytes:
            self.close_frame()

    def close_frame(self) -> None:
        if self.open:
            frame = zstandard.ZstdCompressor(level=3).compress(b"".join(self.open))
            self.append(frame, self.open_size)
            self.open, self.open_size = [], 0

    def append(self, frame: bytes, plain_size: int) -> None:
        self.frames.append(frame)
        self.sizes.append((len(frame), plain_size))
        self.size += len(frame)

    def finish(self) -> bytes:
        """The bundle's bytes."""
        self.close_frame()
        index = zstandard.ZstdCompressor(level=3).compress(json.dumps(self.places).encode())
        self.append(struct.pack("<II", INDEX_MAGIC, len(index)) + index, 0)
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.sizes)
        footer = struct.pack("<IBI", len(self.sizes), 0, SEEKABLE_MAGIC)
        return b"".join(self.frames) + struct.pack("<II", TABLE_MAGIC, len(table) + len(footer)) + table + footer


class Bundle:
    """A finished bundle, read frame by frame."""

    def __init__(self, data: bytes):
        self.data = memoryview(data)
        count, _, magic = struct.unpack("<IBI", self.data[-9:])
        if magic != SEEKABLE_MAGIC:
            raise ValueError("not a seekable bundle")
        self.starts = [0]
        for compressed, _ in struct.iter_unpack("<II", self.data[-9 - 8 * count:-9]):
            self.starts.append(self.starts[-1] + compressed)

    def frame(self, number: int) -> bytes:
        return zstandard.ZstdDecompressor().decompress(self.data[self.starts[number]:self.starts[number + 1]])

    def places(self) -> list[Place]:
        """Where each record lies."""
        index = self.data[self.starts[-2] + 8:self.starts[-1]]
        return [Place(*row) for row in json.loads(zstandard.ZstdDecompressor().decompress(index))]

    def pages(self, places: list[Place]) -> Iterator[Page]:
        """The pages at ``places``; frames that hold none of them stay compressed."""
        number, frame = None, b""
        for place in sorted(places, key=lambda p: p[1:]):
            if place.frame != number:
                number, frame = place.frame, self.frame(place.frame)
            yield from_record(frame[place.offset:place.offset + place.length])
