"""Extract ZIP archives inside a task, since Spark has no built-in ZIP support.

Members are streamed: a task buffers one output batch at a time and reads large archives
incrementally from their files.
"""

import hashlib
import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa

from tallywell.filesystem import open_file, replace_file

OK = "ok"
NO_CSV = "no_csv"
UNREADABLE = "unreadable"

_BLOCK_BYTES = 16 << 10
_ROWS_PER_BATCH = 512
_MAX_NAME_LENGTH = 200
# Exceptions that zipfile raises for corrupt, encrypted or unsupported content.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def text_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each CSV member's text in small blocks of complete lines, skipping the header."""

    def read_blocks(
        _archive_id, _name: str, member: io.BufferedIOBase
    ) -> Iterator[str]:
        member.readline()
        while True:
            block = member.read(_BLOCK_BYTES) + member.readline()
            yield block.decode("utf-8", "replace")
            if len(block) < _BLOCK_BYTES:
                return

    return _for_each_member(batches, read_blocks, "text")


def land_members(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract each CSV member to `folder` and yield its output file name."""

    def extract_member(
        archive_id, name: str, member: io.BufferedIOBase
    ) -> Iterator[str]:
        file_path = _landing_name(str(archive_id), name)
        replace_file(folder, file_path, member)
        yield file_path

    return _for_each_member(batches, extract_member, "file_path")


def _for_each_member(batches, handler, output_column: str) -> Iterator[pa.RecordBatch]:
    """Yield batches of `archive_id`, `file_name`, `status` and each member's `handler` output."""
    names = ("file_name", "status", output_column)
    for batch in batches:
        schema = pa.schema(
            [batch.schema.field("archive_id"), *((n, pa.string()) for n in names)]
        )
        buffer = []
        for archive_id, content, path in zip(batch[0].to_pylist(), *batch.columns[1:]):
            for row in _unpack_archive(
                archive_id, content.as_py(), path.as_py(), handler
            ):
                buffer.append(dict(zip(schema.names, (archive_id, *row), strict=True)))
                if len(buffer) == _ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer = []
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _unpack_archive(
    archive_id, content: bytes | None, path: str, handler
) -> Iterator[tuple]:
    with open_file(path) if content is None else io.BytesIO(content) as file:
        yield from _process_members(archive_id, _open_verified_archive(file), handler)


def _process_members(
    archive_id, archive: zipfile.ZipFile | None, handler
) -> Iterator[tuple]:
    if archive is None:
        yield None, UNREADABLE, None
        return
    csv_members = {
        info.filename: info
        for info in archive.infolist()
        if info.filename.endswith(".csv") and "/" not in info.filename
    }
    if not csv_members:
        yield None, NO_CSV, None
    for name, info in csv_members.items():
        with archive.open(info) as member:
            for value in handler(archive_id, name, member):
                yield name, OK, value


def _open_verified_archive(file: BinaryIO) -> zipfile.ZipFile | None:
    """Return the archive if all entries, even shadowed duplicates, pass the checksum, else None."""
    try:
        archive = zipfile.ZipFile(file)
        for info in archive.infolist():
            with archive.open(info) as member:
                while member.read(1 << 20):
                    pass
    except _CORRUPT_ARCHIVE_ERRORS:
        return None
    return archive


def _landing_name(archive_id: str, member_name: str) -> str:
    """Build a flat, portable file name, prefixed with the archive ID since member names repeat."""
    name = f"{quote(archive_id, safe=' ')}+{quote(member_name, safe=' ')}"
    if len(name) <= _MAX_NAME_LENGTH:
        return name
    return f"{name[: _MAX_NAME_LENGTH // 2]}+{hashlib.sha256(name.encode()).hexdigest()}.csv"
