"""Stream WARC 1.1 (ISO 28500) records in chunks, without loading entire payloads into memory."""

import hashlib
import zlib
from collections.abc import Iterator, Mapping
from itertools import count
from typing import BinaryIO, NamedTuple

_MAX_HEADER_BYTES = 1 << 20
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_ESCAPED_LINE_BREAKS = str.maketrans({"\r": "%0D", "\n": "%0A"})


class Chunk(NamedTuple):
    """A chunk of a record's payload. `bytes_so_far` and `sha1_so_far` are cumulative through this chunk."""

    headers: dict[str, str]
    http_head: bytes
    chunk_number: int
    data: bytes
    bytes_so_far: int
    payload_bytes: int
    sha1_so_far: str


def _read_header_block(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the first blank line, stopping early at `max_bytes` or EOF."""
    header_block = bytearray()
    while len(header_block) < max_bytes:
        line = stream.readline(
            min(max_bytes, _MAX_HEADER_BYTES + 1) - len(header_block)
        )
        header_block += line
        if len(header_block) > _MAX_HEADER_BYTES:
            raise ValueError(
                f"A record's headers are longer than {_MAX_HEADER_BYTES} bytes."
            )
        if not line.strip(b"\r\n"):
            break
    return bytes(header_block)


def _parse_headers(header_block: bytes) -> dict[str, str]:
    """Parse headers, unfolding continuation lines and joining values of repeated headers with commas."""
    headers, name = {}, ""
    for line in filter(bytes.strip, header_block.split(b"\n")):
        text = line.decode(errors="replace")
        if name and text[0] in " \t":
            headers[name] += f" {text.strip()}"
        else:
            name, _, value = (part.strip() for part in text.partition(":"))
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers


def get_header(headers: Mapping[str, str], name: str) -> str | None:
    return next(
        (value for key, value in headers.items() if key.lower() == name.lower()), None
    )


def read_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield the chunks of every record. An empty payload yields one empty chunk.

    Raises ValueError if a record is malformed or truncated.
    """
    while version := stream.readline(64):
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"A record starts with {version!r}.")
        headers = _parse_headers(_read_header_block(stream, _MAX_HEADER_BYTES + 1))
        content_length = get_header(headers, "Content-Length") or ""
        if not content_length.isdecimal():
            raise ValueError(f"A record has the length {content_length!r}.")
        is_http = (
            (get_header(headers, "Content-Type") or "")
            .lower()
            .startswith("application/http")
        )
        http_head = _read_header_block(stream, int(content_length)) if is_http else b""

        payload_bytes = int(content_length) - len(http_head)
        bytes_read = 0
        digest = hashlib.sha1()
        for chunk_number in count():
            read_size = min(chunk_bytes, payload_bytes - bytes_read)
            data = stream.read(read_size)
            if len(data) < read_size:
                raise ValueError("The archive ends inside a record.")
            bytes_read += read_size
            digest.update(data)
            yield Chunk(
                headers,
                http_head,
                chunk_number,
                data,
                bytes_read,
                payload_bytes,
                digest.hexdigest(),
            )
            if bytes_read == payload_bytes:
                break


class RecordWriter:
    """Streaming writer that compresses one record as a separate gzip member."""

    def __init__(
        self,
        stream: BinaryIO,
        headers: Mapping[str, str],
        http_head: bytes,
        payload_bytes: int,
    ):
        self._stream = stream
        self._packer = zlib.compressobj(3, wbits=_GZIP_WBITS)
        self._missing = payload_bytes
        fields = {
            name: value
            for name, value in headers.items()
            if name.lower() != "content-length"
        }
        fields["Content-Length"] = len(http_head) + payload_bytes
        lines = (
            f"{name}: {value}".translate(_ESCAPED_LINE_BREAKS)
            for name, value in fields.items()
        )
        stream.write(
            self._packer.compress(
                "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + http_head
            )
        )

    def write(self, data: bytes) -> None:
        self._missing -= len(data)
        self._stream.write(self._packer.compress(data))

    def close(self) -> None:
        if self._missing:
            raise ValueError(
                f"A record's chunks differ from its length by {self._missing} bytes."
            )
        self._stream.write(self._packer.compress(b"\r\n\r\n") + self._packer.flush())
