"""Stream a ZIP file's central directory and open members without loading the whole directory.

``zipfile.ZipFile`` eagerly loads the central directory, which has an entry for every study.
"""

import io
import zipfile
from collections.abc import Iterator
from struct import calcsize, unpack, unpack_from
from typing import BinaryIO, NamedTuple

# Record signatures and struct formats for the fields used here, from the ZIP specification.
_END, _END_FIELDS = b"PK\x05\x06", "<12xII2x"
_END64, _END64_FIELDS = b"PK\x06\x06", "<40xQQ20x"
_ENTRY = b"PK\x01\x02"
_ENTRY_FIELDS = "<8xHH4xIIIHHH8xI"
_LOCAL_HEADER_FIELDS = "<26xHH"
_MAX_COMMENT_LENGTH = 0xFFFF
_UTF8_FLAG = 0x800
# Sentinel for a size or offset stored in the ZIP64 extra field, and that field's header id.
_SEE_EXTRA, _ZIP64_EXTRA = 0xFFFFFFFF, 1


class ZipEntry(NamedTuple):
    """A member's path, plus the metadata needed to read it under ``ZipInfo`` attribute names."""

    file_path: str
    file_size: int
    compress_size: int
    header_offset: int
    compress_type: int
    CRC: int


def read_central_directory(file: BinaryIO) -> Iterator[ZipEntry]:
    """Yield directory entries in stored order. Raises ``BadZipFile`` for an invalid archive."""
    end, size, offset = _locate_central_directory(file)
    position = file.seek(end - size)
    # Stored offsets exclude any bytes prepended to the archive.
    prefix_length = position - offset
    while position < end:
        header = file.read(calcsize(_ENTRY_FIELDS))
        if not header.startswith(_ENTRY) or len(header) < calcsize(_ENTRY_FIELDS):
            raise zipfile.BadZipFile("The directory is damaged")
        flags, method, crc, compress_size, file_size, *lengths, header_offset = unpack(
            _ENTRY_FIELDS, header
        )
        name, extra, _ = map(file.read, lengths)
        zip64_values = _parse_zip64_extra(extra)
        values = [
            next(zip64_values) if n == _SEE_EXTRA else n
            for n in (file_size, compress_size, header_offset)
        ]
        path = name.decode("utf-8" if flags & _UTF8_FLAG else "cp437")
        yield ZipEntry(path, *values[:2], values[2] + prefix_length, method, crc)
        position += len(header) + sum(lengths)


def open_member(file: BinaryIO, entry: ZipEntry) -> BinaryIO:
    """Open a member as a stream that verifies the CRC once fully read."""
    info = zipfile.ZipInfo(entry.file_path)
    for field in ZipEntry._fields[1:]:
        setattr(info, field, getattr(entry, field))
    file.seek(entry.header_offset)
    lengths = unpack(_LOCAL_HEADER_FIELDS, file.read(calcsize(_LOCAL_HEADER_FIELDS)))
    file.seek(sum(lengths), io.SEEK_CUR)
    return zipfile.ZipExtFile(file, "r", info)


def _locate_central_directory(file: BinaryIO) -> tuple[int, int, int]:
    """Return the central directory's end position, and its declared size and offset."""
    max_tail_bytes = (
        calcsize(_END64_FIELDS) + calcsize(_END_FIELDS) + _MAX_COMMENT_LENGTH
    )
    tail_start = file.seek(max(file.seek(0, io.SEEK_END) - max_tail_bytes, 0))
    tail = file.read()
    record_offset = tail.rfind(_END, 0, len(_END) - calcsize(_END_FIELDS))
    fields = _END_FIELDS
    if record_offset < 0:
        raise zipfile.BadZipFile("File is not a zip file")
    if (
        zip64_offset := record_offset - calcsize(_END64_FIELDS)
    ) >= 0 and tail.startswith(_END64, zip64_offset):
        record_offset = zip64_offset
        fields = _END64_FIELDS
    return tail_start + record_offset, *unpack_from(fields, tail, record_offset)


def _parse_zip64_extra(extra: bytes) -> Iterator[int]:
    while len(extra) >= 4:
        header_id, length = unpack_from("<HH", extra)
        if header_id == _ZIP64_EXTRA:
            yield from unpack_from(f"<{length // 8}Q", extra, 4)
        extra = extra[4 + length :]
    raise zipfile.BadZipFile("A 64-bit size is missing")
