"""Column expressions for parsing CSV files whose columns are data-dependent and have no fixed schema.

All quantifiers are possessive: matching never backtracks, so it takes linear time and constant
stack space regardless of field length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from monthwise.functions.text import ColumnOrName, as_column

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD = rf"(?:{_QUOTED})?+[^,\r\n]*+"
_RECORD = rf"(?:\A{BYTE_ORDER_MARK})?+(?![ \t]*+(?:[\r\n]|\z))({_FIELD}(?:,{_FIELD})*+)"
_FIELD_AND_COMMA = rf"({_FIELD}),"
_UNCLOSED_QUOTE = rf'\A{BYTE_ORDER_MARK}?+(?:(?:{_QUOTED}|(?!"))[^,\r]*+[,\r])*+"[^"]*+(?:""[^"]*+)*+\z'
_QUOTE_MARKS = r'^"|"("?)'


def split_csv_records(content: ColumnOrName) -> Column:
    """Split CSV text into an array of non-blank records. Quoted fields may contain line breaks."""

    def extract_records(lines: Column) -> Column:
        regex_records = F.regexp_extract_all(content, F.lit(_RECORD), 1)
        return F.when(F.exists(lines, leaves_quote_open), regex_records).otherwise(
            F.filter(lines, is_not_blank)
        )

    # Splitting is several times faster than regex matching. The array wrapper ensures the split is evaluated once.
    normalized = F.replace(
        F.btrim(content, F.lit(BYTE_ORDER_MARK)), F.lit("\r"), F.lit("\n")
    )
    return F.transform(F.array(F.split(normalized, "\n")), extract_records)[0]


def is_not_blank(line: ColumnOrName) -> Column:
    """Check whether a line contains anything other than spaces and tabs."""
    return F.regexp_like(line, F.lit(r"[^ \t]"))


def first_csv_record(content: ColumnOrName) -> Column:
    """Return the first non-blank record without parsing the rest, or an empty string if there is none."""
    return F.regexp_extract(content, _RECORD, 1)


def split_raw_fields(record: ColumnOrName) -> Column:
    """Split a record into an array of raw fields, preserving quotes."""
    record = as_column(record)
    regex_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1
    )
    return F.when(record.contains('"'), regex_fields).otherwise(F.split(record, ","))


def field_text(written: Column) -> Column:
    """Unquote and unescape a raw field. An empty, unquoted field becomes null."""
    return F.when(
        written.startswith('"'), F.regexp_replace(written, _QUOTE_MARKS, "$1")
    ).when(written != "", written)


def csv_fields(record: ColumnOrName) -> Column:
    """Split a record into an array of unquoted fields."""
    record = as_column(record)
    unquoted = F.transform(
        split_raw_fields(record), lambda field: F.coalesce(field_text(field), F.lit(""))
    )
    return F.when(record.contains('"'), unquoted).otherwise(F.split(record, ","))


def leaves_quote_open(line: ColumnOrName) -> Column:
    """Check whether a line ends inside a quoted field. A field is quoted only if it starts with a quote."""
    line = as_column(line)
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTE)


def escape_csv_field(text: ColumnOrName) -> Column:
    """Escape ``text`` as a CSV field, quoting it only when necessary."""
    text = as_column(text)
    escaped = F.format_string('"%s"', F.regexp_replace(text, '"', '""'))
    return F.when(text.rlike(r'[",\r\n]'), escaped).otherwise(text)
