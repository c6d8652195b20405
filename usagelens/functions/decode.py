"""Decoding report text: lenient and strict parsing, epoch times and topic payloads.

One parser serves every source. The JSON is read with a fixed schema whose leaves are all
text, so a JSON number, a quoted number and any other value reach us as text and are typed by
explicit rules; nothing is inferred from the data. Lenient parsing keeps bad input as a
corrupt record; strict parsing fails the job on it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schema import WIRE_LINE_SCHEMA, WIRE_TEXT_SCHEMA

# Integers below this are epoch seconds, from it epoch milliseconds (10^11 s is year 5138).
MILLIS_FROM = 10 ** 11
# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z: the years a time may have.
FIRST_SECOND = -62135596800
LAST_SECOND = 253402300799

_INTEGER = r"^-?[0-9]+$"
_BLANK = r"^\s*$"

# Naming the corrupt-record column also stops Spark from pruning unread fields, which would
# otherwise hide errors in them. Only standard JSON is accepted.
PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record",
                 "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def integer_text(text: Column) -> Column:
    """A whole number written as digits (a JSON integer or a quoted one), else null."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def epoch_to_timestamp(text: Column) -> Column:
    """An epoch time given as integer text: seconds below 10^11, milliseconds from there.

    The same instant in seconds and in milliseconds gives equal timestamps; other values,
    and times outside the years 1 to 9999, give null. No time zone shift is applied.
    """
    n = integer_text(text)
    in_seconds = (n < MILLIS_FROM) & (n >= FIRST_SECOND)
    in_millis = (n >= MILLIS_FROM) & (n <= LAST_SECOND * 1000 + 999)
    return (F.when(in_seconds, F.timestamp_seconds(n))
            .when(in_millis, F.timestamp_millis(n)))


def _wrapped(text: Column) -> Column:
    return F.concat(F.lit('{"reports":['), text, F.lit('],"whole_line":'),
                    F.xxhash64(text).cast("string"), F.lit("}"))


def parse_wire(text: Column) -> Column:
    """The JSON text read as a list of reports in the all-text wire schema.

    Spark's reader stops behind the first value, so the text is put inside a list that ends with
    a mark. A second report on the line, or anything else behind the first, then shows. The mark is
    the text's own hash, so no text can hold it.
    """
    return F.from_json(_wrapped(text), WIRE_LINE_SCHEMA, PARSE_OPTIONS)


def _leaves_list(text: Column) -> Column:
    """Whether a text closes the list around it and goes on with fields of its own.

    Only texts with a comma behind a closing bracket can, so others aren't parsed again.
    """
    own = F.json_object_keys(_wrapped(text)) == F.array(F.lit("reports"), F.lit("whole_line"))
    return F.when(text.rlike(r"\]\s*,"), ~F.coalesce(own, F.lit(False))).otherwise(F.lit(False))


def typed_report(wire: Column, text: Column) -> Column:
    """A typed report struct from a parsed wire struct and its source text.

    Text that is not one JSON value, a value that is not an object, or an object whose ``data``
    is not a list of objects gives null fields and ``corrupt_record`` = the text. Blank text,
    ``null`` and ``{}`` give null fields and no corrupt record.
    """
    broken = (wire["_corrupt_record"].isNotNull() | (F.size(wire["reports"]) > 1)
              | ~wire["whole_line"].eqNullSafe(F.xxhash64(text)) | _leaves_list(text))
    corrupt = F.when(broken, text)
    ok = corrupt.isNull()
    report = F.get(wire["reports"], F.lit(0))
    apps = F.transform(report["data"], lambda e: F.struct(
        e["package"].alias("package"), integer_text(e["activetime"]).alias("active_time")))
    return F.struct(
        F.when(ok, report["userId"]).alias("user_id"),
        F.when(ok, report["day"]).alias("day"),
        F.when(ok, epoch_to_timestamp(report["begintime"])).alias("begin_time"),
        F.when(ok, epoch_to_timestamp(report["endtime"])).alias("end_time"),
        F.when(ok, apps).alias("apps"),
        corrupt.alias("corrupt_record"),
    )


def parse_report(text: Column) -> Column:
    """Lenient parse of one JSON report into the typed report struct."""
    return typed_report(parse_wire(text), text)


def quarantine_reason(wire: Column, report: Column, text: Column) -> Column:
    """Why a report line is invalid, or null when it is valid.

    The first reason that applies: ``blank`` (empty or white space), ``malformed`` (corrupt
    record), ``empty`` (``null``, or an object that names none of the report fields),
    ``missing_field`` (null user, day, begin or end time) and ``bad_entry`` (an entry with a
    null package or active time). A missing or empty ``data`` is valid.
    """
    first = F.get(wire["reports"], F.lit(0))
    # A field may be there and null; only lines without any value are looked at again for that.
    named = F.coalesce(F.arrays_overlap(
        F.json_object_keys(text), F.array(*[F.lit(f.name) for f in WIRE_TEXT_SCHEMA])), F.lit(False))
    no_fields = F.when(F.coalesce(*[first[f.name].cast("string") for f in WIRE_TEXT_SCHEMA])
                       .isNull(), ~named).otherwise(F.lit(False))
    missing = (report["user_id"].isNull() | report["day"].isNull()
               | report["begin_time"].isNull() | report["end_time"].isNull())
    bad_entry = F.coalesce(F.exists(report["apps"], lambda e: e["package"].isNull()
                                    | e["active_time"].isNull()), F.lit(False))
    return (F.when(text.isNull() | text.rlike(_BLANK), "blank")
            .when(report["corrupt_record"].isNotNull(), "malformed")
            .when(no_fields, "empty")
            .when(missing, "missing_field")
            .when(bad_entry, "bad_entry"))


def payload_text(value: Column) -> Column:
    """A record's bytes as UTF-8 text, exactly; null stays null."""
    return value.cast("string")
