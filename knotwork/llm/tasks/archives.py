"""Zstandard-compressed WARC files: a dictionary in a leading skippable frame, then one frame per record."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import struct
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote, urlsplit

import zstandard
from pyarrow.fs import FileSystem

# Magic numbers for data frames, the dictionary frame and all skippable frames.
_DATA_FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)
_DICTIONARY_FRAME_MAGIC = struct.pack("<I", 0x184D2A5D)
_SKIPPABLE_FRAME_MAGICS = {
    struct.pack("<I", magic) for magic in range(0x184D2A50, 0x184D2A60)
}

# Header fields required in every record, with their validation patterns, and extra fields required by record type.
_MANDATORY_FIELDS = {
    "warc-type": r"\S+",
    "warc-record-id": r"<\S+:\S+>",
    "warc-date": r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?",
    "content-length": r"[0-9]{1,18}",
}
_FIELDS_BY_TYPE = {
    "response": ("warc-target-uri",),
    "request": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "conversion": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}

_BLANK_LINE = b"\r\n\r\n"
_DICTIONARY_BYTES = 32 << 10
_TRAINING_BYTES = 1 << 20


class ArchiveError(ValueError):
    """Raised when a frame or record is invalid."""


def resolve_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path, which is not percent-encoded, to a file system and a path within it."""
    if not urlsplit(path).scheme:
        return FileSystem.from_uri(os.path.abspath(path))
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe="/:@"))


def format_sha1_digest(digest: bytes) -> str:
    return "sha1:" + base64.b32encode(digest).decode()


def serialize_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a WARC record, adding the block digest and content length headers."""
    fields = {
        **fields,
        "WARC-Block-Digest": format_sha1_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def write_archive(records: Iterable[bytes], sink: BinaryIO, level: int) -> int:
    """Write records and return the count. A dictionary is trained on the first records if there are enough."""
    records = iter(records)
    samples = []
    sample_bytes = 0
    n_records = 0
    while sample_bytes < _TRAINING_BYTES and (record := next(records, None)):
        samples.append(record)
        sample_bytes += len(record)
    try:
        dictionary_size = min(_DICTIONARY_BYTES, sample_bytes // 16)
        dictionary = zstandard.train_dictionary(
            dictionary_size, samples, k=256, d=8, level=level
        )
    except zstandard.ZstdError:
        dictionary = None
    else:
        compressed_dictionary = zstandard.ZstdCompressor(
            level, write_checksum=True
        ).compress(dictionary.as_bytes())
        sink.write(
            _DICTIONARY_FRAME_MAGIC
            + struct.pack("<I", len(compressed_dictionary))
            + compressed_dictionary
        )
    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    for record in chain(samples, records):
        sink.write(compressor.compress(record))
        n_records += 1
    return n_records


def _read_exactly(source: BinaryIO, size: int, max_bytes: int) -> bytes:
    if size > max_bytes:
        raise ArchiveError("the frame is larger than the limit")
    data = source.read(size)
    if len(data) < size:
        raise ArchiveError("the file ends inside a frame")
    return data


def _read_data_frame(source: BinaryIO, max_bytes: int) -> bytes:
    """Read the rest of a data frame using its block headers, so its end is found even if the content is corrupt."""
    frame = bytearray(_DATA_FRAME_MAGIC + _read_exactly(source, 1, max_bytes))
    frame += _read_exactly(
        source, zstandard.frame_header_size(frame) - len(frame), max_bytes
    )
    has_checksum, is_last_block = frame[4] & 4, False
    while not is_last_block:
        frame += _read_exactly(source, 3, max_bytes)
        block_header = int.from_bytes(frame[-3:], "little")
        is_last_block = block_header & 1
        is_rle_block = block_header >> 1 & 3 == 1
        frame += _read_exactly(
            source, 1 if is_rle_block else block_header >> 3, max_bytes - len(frame)
        )
    return bytes(frame) + _read_exactly(source, 4 if has_checksum else 0, max_bytes)


def _decompress_frame(
    frame: bytes, decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> bytes:
    if zstandard.frame_content_size(frame) > max_bytes:
        raise ArchiveError("the content is larger than the limit")
    return decompressor.decompress(frame, max_output_size=max_bytes)


def _parse_headers(header: bytes) -> dict[str, str]:
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise ArchiveError("the record does not start with a known WARC version")
    fields: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        name, value = name.lower(), value.strip()
        if not colon or name in fields and name in _MANDATORY_FIELDS:
            raise ArchiveError(f"malformed or repeated header line {line[:60]!r}")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    required_patterns = _MANDATORY_FIELDS | dict.fromkeys(
        _FIELDS_BY_TYPE.get(fields.get("warc-type"), ()), r".+"
    )
    for name, pattern in required_patterns.items():
        if not re.fullmatch(pattern, fields.get(name, "")):
            raise ArchiveError(f"{name} is missing or malformed")
    return fields


def _check_digest(fields: Mapping[str, str], field_name: str, data: bytes) -> None:
    algorithm, _, expected_digest = fields.get(field_name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, data).digest()
        if expected_digest.rstrip("=") not in (
            digest.hex(),
            base64.b32encode(digest).decode().lower().rstrip("="),
        ):
            raise ArchiveError(f"{field_name} does not match the content")


def parse_record(record: bytes) -> dict:
    """Validate a record's headers, length and digests, and return its ``headers, http_head, payload``."""
    header, _, body = record.partition(_BLANK_LINE)
    fields = _parse_headers(header)
    block = body[: -len(_BLANK_LINE)]
    if len(block) != int(fields["content-length"]) or not body.endswith(_BLANK_LINE):
        raise ArchiveError("the record does not end where its content-length says")
    _check_digest(fields, "warc-block-digest", block)
    http_head, payload = None, block
    if fields.get("content-type", "").startswith("application/http"):
        raw_http_head, _, payload = block.partition(_BLANK_LINE)
        http_head = raw_http_head.decode("latin-1")
    if fields["warc-type"] == "revisit":
        payload = None
    elif (
        "warc-truncated" not in fields
        and "transfer-encoding" not in (http_head or "").lower()
    ):
        _check_digest(fields, "warc-payload-digest", payload)
    return {"headers": fields, "http_head": http_head, "payload": payload}


def read_archive(source: BinaryIO, max_bytes: int) -> Iterator[dict]:
    """Yield each data frame's ``offset`` and ``length`` with its parsed record or an ``error``.

    Reading continues after a corrupt record. If the next frame cannot be located, it stops with a final error.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while magic := source.read(4):
            if magic in _SKIPPABLE_FRAME_MAGICS:
                content = _read_exactly(
                    source,
                    int.from_bytes(_read_exactly(source, 4, max_bytes), "little"),
                    max_bytes,
                )
                length = 8 + len(content)
                if magic == _DICTIONARY_FRAME_MAGIC:
                    if content.startswith(_DATA_FRAME_MAGIC):
                        content = _decompress_frame(
                            content, zstandard.ZstdDecompressor(), max_bytes
                        )
                    decompressor = zstandard.ZstdDecompressor(
                        zstandard.ZstdCompressionDict(content)
                    )
            elif magic == _DATA_FRAME_MAGIC:
                length = len(frame := _read_data_frame(source, max_bytes))
                try:
                    parsed = parse_record(
                        _decompress_frame(frame, decompressor, max_bytes)
                    )
                except (ArchiveError, zstandard.ZstdError) as error:
                    parsed = {"error": str(error)}
                yield {"offset": offset, "length": length, **parsed}
            else:
                raise ArchiveError("no Zstandard frame starts here")
            offset += length
    except (ArchiveError, zstandard.ZstdError) as error:
        yield {"offset": offset, "error": str(error)}
