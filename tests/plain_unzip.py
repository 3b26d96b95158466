"""Reference implementation of archive parsing using only the standard library."""

import csv
import io
import re
import zipfile
from contextlib import suppress
from datetime import UTC, datetime

from tests.support import read_table_rows


def read_csv_members(zip_bytes: bytes) -> dict[str, str] | None:
    """Return the text of each top-level CSV by filename, or None if the archive is unreadable."""
    try:
        with zipfile.ZipFile(io.BytesIO(zip_bytes)) as archive:
            entries = {info.filename: archive.read(info) for info in archive.infolist()}
    except zipfile.BadZipFile:
        return None
    is_top_level_csv = re.compile(r"[^/]*\.csv").fullmatch
    return {
        name: data.decode("utf-8-sig")
        for name, data in entries.items()
        if is_top_level_csv(name)
    }


def read_member_profiles(data_dir: str) -> list[tuple]:
    """Return the archive ID, name, status, row count and column count of each CSV member."""
    profiles = []
    for archive in read_table_rows(data_dir, "landing_archives"):
        members = read_csv_members(archive["zip_bytes"])
        if not members:
            status = "unreadable" if members is None else "no_csv"
            profiles.append((archive["archive_id"], None, status, None, None))
        for name, text in (members or {}).items():
            header, *rows = _parse_csv_records(text) or [[]]
            profiles.append((archive["archive_id"], name, "ok", len(rows), len(header)))
    return profiles


def read_archived_responses(data_dir: str) -> list[tuple]:
    """Return the archive ID, timestamp and answers of each response."""
    return [
        (
            archive["archive_id"],
            _parse_timestamp(time),
            *(a or None for a in (answers + [""] * 16)[:16]),
        )
        for archive in read_table_rows(data_dir, "landing_archives")
        for text in (read_csv_members(archive["zip_bytes"]) or {}).values()
        for time, *answers in _parse_csv_records(text)[1:]
    ]


def _parse_csv_records(text: str) -> list[list[str]]:
    """Parse CSV text, masking bare CRs because the csv module treats them as line endings."""
    lines = (
        line.replace("\r", "\0") for line in re.split(r"\r?\n", text) if line.strip(" ")
    )
    return [
        [field.replace("\0", "\r") for field in record] for record in csv.reader(lines)
    ]


def _parse_timestamp(text: str) -> datetime | None:
    with suppress(ValueError):
        parsed = datetime.fromisoformat(text)
        if text[11:13] != "24":
            return parsed.replace(tzinfo=parsed.tzinfo or UTC).astimezone(UTC)
    return None
