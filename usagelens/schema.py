"""Report schemas.

A report is one user, one time span and a list of apps with their active time. It travels as
JSON (``userId, day, begintime, endtime, data[{package, activetime}]``) and is parsed with a
fixed schema; nothing is ever inferred from the data.
"""

from pyspark.sql import types as T

# The wire schema with every leaf read as text. Numbers, quoted numbers and other JSON values
# all arrive as their text, and are typed afterwards so bad values become nulls, not errors.
WIRE_TEXT_SCHEMA = T.StructType([
    T.StructField("userId", T.StringType()),
    T.StructField("day", T.StringType()),
    T.StructField("begintime", T.StringType()),
    T.StructField("endtime", T.StringType()),
    T.StructField("data", T.ArrayType(T.StructType([
        T.StructField("package", T.StringType()),
        T.StructField("activetime", T.StringType()),
    ]))),
])

# What a line is parsed as: a list that should hold one report, and a mark made from the line.
WIRE_LINE_SCHEMA = T.StructType([
    T.StructField("reports", T.ArrayType(WIRE_TEXT_SCHEMA)),
    T.StructField("whole_line", T.LongType()),
    T.StructField("_corrupt_record", T.StringType()),
])

APP_ENTRY = T.StructType([
    T.StructField("package", T.StringType()),
    T.StructField("active_time", T.LongType()),
])

# A typed report as the parsers return it.
REPORT = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("day", T.StringType()),
    T.StructField("begin_time", T.TimestampType()),
    T.StructField("end_time", T.TimestampType()),
    T.StructField("apps", T.ArrayType(APP_ENTRY)),
    T.StructField("corrupt_record", T.StringType()),
])

# Reports already parsed by the declared schema (the ``usage_reports`` table).
PARSED_REPORTS = T.StructType([
    T.StructField("userId", T.StringType()),
    T.StructField("day", T.StringType()),
    T.StructField("begintime", T.TimestampType()),
    T.StructField("endtime", T.TimestampType()),
    T.StructField("data", T.ArrayType(T.StructType([
        T.StructField("activetime", T.LongType()),
        T.StructField("package", T.StringType()),
    ]))),
    T.StructField("source_file", T.StringType()),
    T.StructField("arrived", T.TimestampType()),
])

# Raw lines of log files.
LOG_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("modified", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

# Records of the report topic, in the layout of Spark's Kafka source.
TOPIC_RECORDS = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Change log of running per-user daily totals.
DAILY_TOTALS_LOG = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("day", T.StringType()),
    T.StructField("package", T.StringType()),
    T.StructField("active_time", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
])

# Valid reports of both sources in one table.
CLEAN_REPORTS = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("arrival_time", T.TimestampType()),
    *REPORT.fields[:-1],
])

# Valid reports of the topic as wide rows, with their record time.
ARCHIVED_REPORTS = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("day", T.StringType()),
    T.StructField("end_time", T.TimestampType()),
    T.StructField("apps", T.MapType(T.StringType(), T.LongType())),
])

# Active time per app in sliding windows.
APP_WINDOW_TOTALS = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("package", T.StringType()),
    T.StructField("active_time", T.LongType()),
])

USAGE_KEYS = ("user_id", "day", "package")
