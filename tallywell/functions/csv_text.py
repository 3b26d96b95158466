"""Parse CSV text in a string column, for cases that Spark's CSV reader cannot handle.

The built-in reader requires one schema for all files and hides each line's actual field count,
which makes it unsuitable for audits and files with unknown schemas. These functions treat an
unclosed quote as a literal character.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = "\ufeff"

# Possessive quantifiers keep matching linear and avoid stack overflows on long input.
_QUOTED = r'"[^"]*+"'
_FIELD = rf'((?:[^",]++|{_QUOTED}|")*+)'
_RECORD_TEXT = rf'(?:[^"\r\n]++|{_QUOTED}|"|\r(?!\n))++'
_RECORD = rf"(?<![^\n])(?! *+(?:\r?\n|\z)){_RECORD_TEXT}"


def is_blank(line: Column) -> Column:
    """Return whether a line is empty or contains only spaces."""
    return F.trim(line) == ""


def strip_byte_order_mark(text: Column) -> Column:
    """Remove one leading byte order mark (BOM), if present."""
    return F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing CR left by splitting CRLF text on LF."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def first_line(text: Column) -> Column:
    """Return the first line of a file, without its BOM or line ending."""
    return strip_byte_order_mark(
        strip_carriage_return(F.substring_index(text, "\n", 1))
    )


def split_lines(text: Column) -> Column:
    """Split text into lines on LF or CRLF, even inside quotes."""
    return F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")


def split_records(text: Column, opens_file: bool = True) -> Column:
    """Split CSV text into records, preserving quoted line breaks and skipping blank lines.

    A leading BOM is removed only at the start of a file (`opens_file`); elsewhere it is data.
    """
    content = strip_byte_order_mark(text) if opens_file else text
    return F.regexp_extract_all(content, F.lit(_RECORD), 0)


def text_of_first_records(text: Column, num_records: int) -> Column:
    """Return the text of a CSV file up to the end of its first `num_records` records."""
    pattern = (
        rf"\A{_BYTE_ORDER_MARK}?+(?:(?: *+\r?\n)*+{_RECORD_TEXT}){{0,{num_records}}}+"
    )
    return F.regexp_extract(text, pattern, 0)


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields. Empty fields become empty strings."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD + ","), 1
    )
    unquoted_fields = F.when(record.contains('"'), F.transform(raw_fields, unquote))
    return unquoted_fields.otherwise(F.split(record, ","))


def first_field(record: Column) -> Column:
    """Extract and unquote the first field of a record without splitting the rest."""
    prefix = F.substring_index(record, ",", 1)
    unquoted_field = unquote(F.regexp_extract(record, _FIELD, 1))
    return F.when(prefix.contains('"'), unquoted_field).otherwise(prefix)


def field_count(record: Column) -> Column:
    """Count the fields in a record, including empty ones."""
    stripped = F.when(
        record.contains('"'), F.regexp_replace(record, _QUOTED, "")
    ).otherwise(record)
    return _count_occurrences(stripped, ",") + 1


def has_open_quote(line: Column) -> Column:
    """Return whether a line has an odd number of double quotes."""
    return _count_occurrences(line, '"') % 2 == 1


def unquote(field: Column) -> Column:
    """If a field is quoted, remove its enclosing quotes and unescape its doubled quotes."""
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def column_names(header_fields: Column) -> Column:
    """Normalize header fields for comparison: strip outer spaces and quotes, then lowercase."""
    return F.transform(
        header_fields, lambda name: F.lower(F.trim(unquote(F.trim(name))))
    )


def _count_occurrences(text: Column, ascii_character: str) -> Column:
    return F.octet_length(text) - F.octet_length(
        F.replace(text, F.lit(ascii_character))
    )
