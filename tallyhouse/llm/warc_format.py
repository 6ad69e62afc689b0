"""WARC 1.1 records and archives in the IIPC's "Zstandard Compression for WARC Files" format.

An archive starts with a skippable frame containing a dictionary. Each record is a separate frame, which allows
random access by offset, while the dictionary avoids repeating the headers and markup that records have in common.
"""

import struct
from collections.abc import Iterator, Mapping, Sequence

import zstandard

_SKIPPABLE_HEADER = struct.Struct("<II")
_SKIPPABLE_MAGIC = 0x184D2A50
_DICTIONARY_MAGIC = 0x184D2A5D
_MIN_SAMPLES = 16
_CHUNK_BYTES = 2**13

# Header of a one-byte skippable frame. Its content is the line feed that Spark's text writer appends to each row.
LINE_FEED_FRAME = _SKIPPABLE_HEADER.pack(_SKIPPABLE_MAGIC, 1)


def format_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting fields whose value is ``None``."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join(
        [
            f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode(),
            block,
            b"\r\n\r\n",
        ]
    )


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC record into its header fields, keyed by lowercase name, and its content block."""
    header, _, body = record.partition(b"\r\n\r\n")
    version, *lines = header.decode(errors="replace").split("\r\n")
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    if not version.startswith("WARC/") or fields.get("content-length") != str(
        len(body) - 4
    ):
        raise ValueError("a frame does not hold one whole WARC record")
    return fields, body[:-4]


def train_dictionary(records: Sequence[bytes], size: int, level: int) -> bytes:
    """Train a Zstandard dictionary of at most ``size`` bytes, repeating the records if there are too few."""
    samples = [*records, format_record({"WARC-Type": "response"}, b"")]
    samples *= -(-_MIN_SAMPLES // len(samples))
    return zstandard.train_dictionary(
        size, samples, k=min(size, 512), d=8, split_point=1.0, level=level
    ).as_bytes()


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the skippable dictionary frame that starts an archive."""
    return _SKIPPABLE_HEADER.pack(_DICTIONARY_MAGIC, len(dictionary)) + dictionary


def build_record_compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    """Build a compressor whose frames include the content size, checksum and dictionary id that the format requires."""
    return zstandard.ZstdCompressor(
        level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )


def read_frames(archive: bytes | memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and content of each record. Raise on a corrupt or truncated frame."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(archive):
        start = offset
        magic, size = _SKIPPABLE_HEADER.unpack_from(archive, offset)
        if magic & ~0xF == _SKIPPABLE_MAGIC:
            offset += _SKIPPABLE_HEADER.size + size
            if offset > len(archive):
                raise ValueError("the archive is cut off")
            if magic == _DICTIONARY_MAGIC:
                dictionary = bytes(archive[offset - size : offset])
                if dictionary.startswith(zstandard.FRAME_HEADER):
                    dictionary = zstandard.decompress(dictionary)
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(dictionary)
                )
            continue
        frame, chunks = decompressor.decompressobj(), []
        while not frame.eof:
            if offset == len(archive):
                raise ValueError("the archive is cut off")
            chunks.append(frame.decompress(archive[offset : offset + _CHUNK_BYTES]))
            offset = min(offset + _CHUNK_BYTES, len(archive))
        offset -= len(frame.unused_data)
        yield start, offset - start, b"".join(chunks)
