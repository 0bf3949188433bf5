"""Column expressions for web server access-log lines.

A log record looks like::

    host - - [dd/Mon/yyyy:HH:mm:ss -0400] "METHOD resource PROTOCOL" status size

Records are found with one Java regular expression evaluated by Spark's
``regexp_extract_all``: every non-overlapping left-to-right match anywhere in
the line is a record, so a line holding two records yields two, and a line
with none yields nothing (it is rejected).  The size is optional.  Fields are
then pulled out of each matched record with ``regexp_extract``; the time text
is turned into a wall-clock ``timestamp_ntz`` with ``try_make_timestamp_ntz``,
which ignores the offset and never shifts a time that falls into a daylight
saving gap of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fennec.functions.numbers import all_digits

# One access-log record: host, time text, method, resource, protocol, status
# and an optional size (groups 1 to 7).
# The host starts after a blank and is taken whole, so a long run without
# blanks is read once and not again from each of its characters.
RECORD_PATTERN = r'(?<!\S)(\S++) - - \[([^\]]*)\] "(\S+) (\S+) (\S+)" (\S+)(?: (\S+))?'
_ANCHORED = "^" + RECORD_PATTERN

# Leading dd/Mon/yyyy:HH:mm:ss of a time text.
TIME_PATTERN = r"^([0-9]{2})/([A-Za-z]{3})/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-5][0-9])"
# English month abbreviations, January first.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

RECORD_FIELDS = ["host", "time_text", "method", "resource", "protocol", "status_text", "size_text"]


def log_records(line: Column) -> Column:
    """Array of every record matched in ``line``, left to right."""
    return F.regexp_extract_all(line, F.lit(RECORD_PATTERN), 0)


def record_field(record: Column, name: str) -> Column:
    """One named field of a matched record (empty string when absent), by
    re-matching the record; :func:`split_record` is the fast equivalent."""
    return F.regexp_extract(record, _ANCHORED, RECORD_FIELDS.index(name) + 1)


def split_record(record: Column) -> dict[str, Column]:
    """Fields of a record already matched by ``RECORD_PATTERN``, cut with
    plain string functions instead of a second regular expression.

    This is exact for matched records: the host has no blank, so the first
    `` - - [`` ends it; the time text has no ``]``, so the first ``]`` ends
    it; after ``] "`` come method, resource, protocol plus the closing quote,
    status and an optional size, separated by single blanks."""
    host = F.substring_index(record, " - - [", 1)
    rest = F.substring(record, F.length(host) + 7, 1 << 30)
    time_text = F.substring_index(rest, "]", 1)
    request = F.substring(rest, F.length(time_text) + 4, 1 << 30)
    parts = F.split(request, " ", -1)
    quoted_protocol = F.get(parts, 2)
    return {
        "host": host,
        "time_text": time_text,
        "method": F.get(parts, 0),
        "resource": F.get(parts, 1),
        "protocol": F.substring(quoted_protocol, 1, F.length(quoted_protocol) - 1),
        "status_text": F.get(parts, 3),
        "size_text": F.get(parts, 4),
    }


def parse_log_time(time_text: Column) -> Column:
    """Wall-clock time of the leading ``dd/Mon/yyyy:HH:mm:ss``; the offset is
    ignored; NULL when the text does not start that way or is not a real
    date-time (``31/Jun/2031``)."""
    def part(start: int, length: int) -> Column:
        return F.substring(time_text, start, length)

    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), part(4, 3))
    ok = time_text.rlike(TIME_PATTERN) & (month > 0)
    return F.when(
        ok,
        F.try_make_timestamp_ntz(
            years=part(8, 4).cast("int"),
            months=month.cast("int"),
            days=part(1, 2).cast("int"),
            hours=part(13, 2).cast("int"),
            mins=part(16, 2).cast("int"),
            secs=part(19, 2).cast("decimal(8,6)"),
        ),
    )


def record_columns(record: Column) -> list[Column]:
    """Typed columns of one matched record, in output order."""
    f = split_record(record)
    return [
        f["host"].alias("host"),
        parse_log_time(f["time_text"]).alias("ts"),
        f["method"].alias("method"),
        f["resource"].alias("resource"),
        f["protocol"].alias("protocol"),
        all_digits(f["status_text"], "int").alias("status_code"),
        all_digits(f["size_text"], "bigint").alias("size"),
    ]
