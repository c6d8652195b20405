"""What the report queries return, stated as DuckDB SQL over the raw tables.

Each constant is a query over views named after the tables (``usage_reports``, ``log_lines``,
``topic_messages``, ``daily_usage_store``). The tests run them in DuckDB and compare the
results with the Spark jobs row for row. They state results, not plans: the Spark jobs are
written for a cluster, these for clarity.
"""

# Flat usage rows: one per entry of a report's list.
USAGE_ROWS_CTE = """
WITH usage AS (
  SELECT userId AS user_id, day, endtime AS end_time,
         e.package AS package, e.activetime AS active_time
  FROM (SELECT userId, day, endtime, unnest(data) AS e FROM usage_reports))
"""

FLATTEN_USAGE_SQL = USAGE_ROWS_CTE + "SELECT * FROM usage"

# Sliding windows of d seconds every s seconds, as a window start per row and window.
_WINDOWS = """
windowed AS (
  SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + {d}) AS window_end, *
  FROM (SELECT (epoch_us(end_time) // 1000000 // {s} - i) * {s} AS ws, *
        FROM usage, range(({d} + {s} - 1) // {s}) t(i)
        WHERE end_time IS NOT NULL)
  WHERE epoch_us(end_time) < (ws + {d}) * 1000000)
"""


def _windowed(d: int, s: int, keys: str) -> str:
    return (USAGE_ROWS_CTE + ", " + _WINDOWS.format(d=d, s=s) +
            f"SELECT window_start, window_end, {keys}, sum(active_time)::BIGINT AS active_time "
            f"FROM windowed GROUP BY window_start, window_end, {keys}")


APP_USAGE_SLIDING_SQL = _windowed(300, 60, "package")
USER_APP_USAGE_SLIDING_SQL = _windowed(120, 60, "user_id, day, package")
DAY_APP_USAGE_TRAILING_HOUR_SQL = _windowed(3600, 60, "day, package")
USER_APP_USAGE_TRAILING_HOUR_SQL = _windowed(3600, 120, "user_id, day, package")
APP_USAGE_HOURLY_SQL = _windowed(3600, 3600, "package")
USER_APP_USAGE_HOURLY_SQL = _windowed(3600, 3600, "user_id, day, package")
WINDOWED_USAGE_CUSTOM_SQL = _windowed(600, 300, "user_id")

APP_USERS_TRAILING_HOUR_SQL = USAGE_ROWS_CTE + ", " + _WINDOWS.format(d=3600, s=60) + """
SELECT window_start, window_end, package, count(DISTINCT user_id) AS users
FROM windowed GROUP BY window_start, window_end, package"""

ASSIGN_WINDOWS_SQL = USAGE_ROWS_CTE + ", " + _WINDOWS.format(d=300, s=60) + """
SELECT window_start, window_end, user_id, day, end_time, package, active_time FROM windowed"""

APP_USAGE_MINUTE_PANES_SQL = USAGE_ROWS_CTE + """
SELECT to_timestamp(p) AS window_start, to_timestamp(p + 60) AS window_end, package,
       count(*) AS entries, sum(active_time)::BIGINT AS active_time
FROM (SELECT epoch_us(end_time) // 60000000 * 60 AS p, * FROM usage WHERE end_time IS NOT NULL)
GROUP BY p, package"""

APP_USAGE_DAILY_SQL = USAGE_ROWS_CTE + """
SELECT day, package, sum(active_time)::BIGINT AS active_time FROM usage GROUP BY day, package"""

USER_APP_USAGE_DAILY_SQL = USAGE_ROWS_CTE + """
SELECT user_id, day, package, sum(active_time)::BIGINT AS active_time
FROM usage GROUP BY user_id, day, package"""

EXPLODE_APPS_SQL = """
SELECT userId AS user_id, day, begintime AS begin_time, endtime AS end_time, source_file,
       arrived AS arrival_time, (generate_subscripts(data, 1) - 1)::INTEGER AS pos,
       unnest(data) AS app
FROM usage_reports"""

REPORT_APP_PAIRS_SQL = """
SELECT userId AS user_id, endtime AS end_time,
       list_transform(data, lambda e: {'package': e.package, 'active_time': e.activetime}) AS pairs
FROM usage_reports"""

RECENT_REPORTS_SQL = """
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 3600) AS window_end,
       userId AS user_id, day, endtime AS end_time, arrived AS arrival_time, source_file,
       data AS apps
FROM (SELECT (epoch_us(arrived) // 1000000 // 60 - i) * 60 AS ws, *
      FROM usage_reports, range(60) t(i))
WHERE epoch_us(arrived) < (ws + 3600) * 1000000"""

_DAILY = USAGE_ROWS_CTE + """, daily AS (
  SELECT day, package, sum(active_time)::BIGINT AS active_time FROM usage GROUP BY day, package)
"""

TOP_APPS_PER_DAY_SQL = _DAILY + """
SELECT day, rank::INTEGER AS rank, package, active_time FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY active_time DESC, package) AS rank
  FROM daily WHERE package IS NOT NULL AND active_time IS NOT NULL)
WHERE rank <= 10"""

USER_TOP_APP_PER_DAY_SQL = USAGE_ROWS_CTE + """, ud AS (
  SELECT user_id, day, package, sum(active_time)::BIGINT AS active_time
  FROM usage GROUP BY user_id, day, package)
SELECT user_id, day, package, active_time FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, day ORDER BY active_time DESC, package) AS r
  FROM ud WHERE package IS NOT NULL AND active_time IS NOT NULL)
WHERE r = 1"""

APP_SHARE_OF_DAY_SQL = _DAILY + """
SELECT day, package, active_time, day_total,
       CASE WHEN day_total <> 0 THEN active_time::DOUBLE / day_total::DOUBLE END AS share
FROM (SELECT *, (sum(active_time) OVER (PARTITION BY day))::BIGINT AS day_total FROM daily)"""

DISTINCT_USERS_PER_APP_DAILY_SQL = USAGE_ROWS_CTE + """
SELECT day, package, count(DISTINCT user_id) AS users FROM usage GROUP BY day, package"""

DAILY_ACTIVE_USERS_SQL = """
SELECT day, count(DISTINCT userId) AS users, count(*) AS reports,
       sum(coalesce(len(data), 0))::BIGINT AS usage_rows
FROM usage_reports GROUP BY day"""

APP_USAGE_ROLLUP_SQL = USAGE_ROWS_CTE + """
SELECT CASE grouping(day, package) WHEN 0 THEN 'day_package' WHEN 1 THEN 'day' ELSE 'all' END
         AS level, day, package, sum(active_time)::BIGINT AS active_time
FROM usage GROUP BY ROLLUP (day, package)"""

APP_USAGE_HOUR_OVER_HOUR_SQL = USAGE_ROWS_CTE + """, hourly AS (
  SELECT to_timestamp(epoch_us(end_time) // 3600000000 * 3600) AS window_start, package,
         sum(active_time)::BIGINT AS active_time
  FROM usage WHERE end_time IS NOT NULL GROUP BY 1, 2)
SELECT c.window_start, c.package, c.active_time, p.active_time AS prev_active_time,
       c.active_time - p.active_time AS change
FROM hourly c LEFT JOIN hourly p
  ON p.window_start = c.window_start - INTERVAL 1 HOUR
 AND p.package IS NOT DISTINCT FROM c.package"""

USER_RUNNING_DAILY_TOTAL_SQL = """
WITH r AS (
  SELECT userId AS user_id, day, endtime AS end_time, source_file,
         (SELECT sum(e.activetime) FROM (SELECT unnest(data) AS e))::BIGINT AS report_time
  FROM usage_reports WHERE endtime IS NOT NULL)
SELECT user_id, day, end_time, source_file, report_time,
       (sum(report_time) OVER (PARTITION BY user_id, day ORDER BY end_time
                               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT
         AS running_time
FROM r"""

APP_COOCCURRENCE_SQL = """
WITH s AS (
  SELECT list_sort(list_distinct(list_filter(list_transform(data, lambda e: e.package),
                                             lambda p: p IS NOT NULL))) AS apps
  FROM usage_reports),
p AS (SELECT a.x AS package_a, b.y AS package_b
      FROM (SELECT apps, unnest(apps) AS x FROM s) a, LATERAL (SELECT unnest(a.apps) AS y) b
      WHERE a.x < b.y)
SELECT package_a, package_b, count(*) AS reports FROM p GROUP BY package_a, package_b"""

FIRST_SEEN_APPS_SQL = USAGE_ROWS_CTE + """
SELECT package, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS days
FROM usage WHERE package IS NOT NULL AND day IS NOT NULL GROUP BY package"""

APP_USAGE_SESSION_WINDOWS_SQL = USAGE_ROWS_CTE + """, marked AS (
  SELECT *, CASE WHEN lag(end_time) OVER w IS NULL
                   OR end_time >= lag(end_time) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new
  FROM usage WHERE end_time IS NOT NULL
  WINDOW w AS (PARTITION BY user_id, package ORDER BY end_time)),
numbered AS (
  SELECT *, sum(new) OVER (PARTITION BY user_id, package ORDER BY end_time
                           ROWS UNBOUNDED PRECEDING) AS sid
  FROM marked)
SELECT user_id, package, min(end_time) AS session_start,
       max(end_time) + INTERVAL 30 MINUTE AS session_end, count(*) AS entries,
       sum(active_time)::BIGINT AS active_time
FROM numbered GROUP BY user_id, package, sid"""

# Lenient parse of report text: the rules of ``usagelens.functions.decode`` in DuckDB's JSON
# functions. ``src`` yields the text as ``line`` beside any columns to carry; ``state`` is
# blank, null, corrupt or ok.
_PARSE_STEPS = """
st AS (
  SELECT *,
    CASE WHEN regexp_matches(line, '^\\s*$') THEN 'blank'
         WHEN regexp_matches(line, '^\\s*null\\s*$') THEN 'null'
         WHEN NOT json_valid(line) THEN 'corrupt'
         WHEN json_type(line) <> 'OBJECT' THEN 'corrupt'
         WHEN coalesce(json_type(line, '$.data'), 'NULL') NOT IN ('ARRAY', 'NULL') THEN 'corrupt'
         WHEN json_type(line, '$.data') = 'ARRAY' AND list_bool_or(list_transform(
                CAST(json_extract(line, '$.data') AS JSON[]),
                lambda e: json_type(e) NOT IN ('OBJECT', 'NULL'))) THEN 'corrupt'
         ELSE 'ok' END AS state
  FROM src),
txt AS (
  SELECT *, CASE WHEN state = 'ok' THEN line->>'$.userId' END AS user_id,
         CASE WHEN state = 'ok' THEN line->>'$.day' END AS day,
         CASE WHEN state = 'ok' THEN line->>'$.begintime' END AS b,
         CASE WHEN state = 'ok' THEN line->>'$.endtime' END AS e,
         CASE WHEN state = 'ok' AND json_type(line, '$.data') = 'ARRAY'
              THEN CAST(json_extract(line, '$.data') AS JSON[]) END AS d
  FROM st),
nums AS (
  SELECT *, CASE WHEN regexp_matches(b, '^-?[0-9]+$') THEN TRY_CAST(b AS BIGINT) END AS bn,
            CASE WHEN regexp_matches(e, '^-?[0-9]+$') THEN TRY_CAST(e AS BIGINT) END AS en
  FROM txt),
parsed AS (
  SELECT * EXCLUDE (b, e, d, bn, en),
    CASE WHEN bn < 100000000000 AND bn >= -62135596800 THEN make_timestamp(bn * 1000000)
         WHEN bn >= 100000000000 AND bn <= 253402300799999 THEN make_timestamp(bn * 1000)
    END::TIMESTAMPTZ AS begin_time,
    CASE WHEN en < 100000000000 AND en >= -62135596800 THEN make_timestamp(en * 1000000)
         WHEN en >= 100000000000 AND en <= 253402300799999 THEN make_timestamp(en * 1000)
    END::TIMESTAMPTZ AS end_time,
    list_transform(d, lambda x: {'package': x->>'package',
      'active_time': CASE WHEN regexp_matches(x->>'activetime', '^-?[0-9]+$')
                          THEN TRY_CAST(x->>'activetime' AS BIGINT) END}) AS apps,
    CASE WHEN state = 'corrupt' THEN line END AS corrupt_record
  FROM nums)
"""

_PARSED_LINES = ("WITH src AS (SELECT file_name, line_no, modified, line FROM log_lines),"
                 + _PARSE_STEPS)

PARSE_REPORTS_LENIENT_SQL = _PARSED_LINES + """
SELECT file_name, line_no, user_id, day, begin_time, end_time, apps, corrupt_record FROM parsed"""

READ_LOG_FILES_SQL = _PARSED_LINES + """
SELECT file_name, line_no, modified AS arrival_time, user_id, day, begin_time, end_time, apps,
       corrupt_record FROM parsed"""

READ_DAY_FILES_SQL = READ_LOG_FILES_SQL + " WHERE starts_with(file_name, '2025-03-10')"

EPOCH_TO_TIMESTAMP_SQL = _PARSED_LINES + """
SELECT file_name, line_no, begin_time, end_time FROM parsed"""

_QUARANTINED = _PARSED_LINES + """, checked AS (
  SELECT *, CASE
    WHEN state = 'blank' THEN 'blank'
    WHEN state = 'corrupt' THEN 'malformed'
    WHEN state = 'null' OR (json_type(line, '$.userId') IS NULL
         AND json_type(line, '$.day') IS NULL
         AND json_type(line, '$.begintime') IS NULL
         AND json_type(line, '$.endtime') IS NULL
         AND json_type(line, '$.data') IS NULL) THEN 'empty'
    WHEN user_id IS NULL OR day IS NULL OR begin_time IS NULL OR end_time IS NULL
         THEN 'missing_field'
    WHEN coalesce(list_bool_or(list_transform(apps, lambda a: a.package IS NULL
                                                   OR a.active_time IS NULL)), false)
         THEN 'bad_entry'
    END AS reason
  FROM parsed)
"""

QUARANTINE_BAD_LINES_SQL = _QUARANTINED + """
SELECT file_name, line_no, reason, line FROM checked WHERE reason IS NOT NULL"""

LOG_FILE_QUALITY_SQL = _QUARANTINED + """
SELECT file_name, max(modified) AS modified, count(*) AS lines,
       count(reason) AS quarantined, count(*) - count(reason) AS valid_reports,
       coalesce(sum(CASE WHEN reason IS NULL THEN coalesce(len(apps), 0) END), 0)::BIGINT
         AS usage_rows
FROM checked GROUP BY file_name"""

REPORT_LOG_BACKFILL_SQL = _PARSED_LINES + """
SELECT file_name, line_no, (generate_subscripts(apps, 1) - 1)::INTEGER AS pos,
       modified AS arrival_time, user_id, day, end_time,
       unnest(apps).package AS package, unnest(apps).active_time AS active_time
FROM parsed"""

PAYLOAD_TEXT_SQL = """
SELECT topic, "partition", "offset", decode(value) AS value FROM topic_messages"""

TOPIC_PAYLOAD_ECHO_SQL = PAYLOAD_TEXT_SQL + " WHERE topic = 'behavior'"

READ_TOPIC_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType
FROM topic_messages WHERE topic = 'behavior'"""

DEDUP_REDELIVERED_MESSAGES_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM (
  SELECT *, row_number() OVER (PARTITION BY value
                               ORDER BY "timestamp", topic, "partition", "offset") AS r
  FROM topic_messages WHERE value IS NOT NULL)
WHERE r = 1"""

TOPIC_PARTITION_OFFSETS_SQL = """
SELECT topic, "partition", count(*) AS records, min("offset") AS min_offset,
       max("offset") AS max_offset, max("offset") - min("offset") + 1 - count(*) AS gaps,
       count(*) - count(value) AS null_values, min("timestamp") AS min_timestamp,
       max("timestamp") AS max_timestamp, count(CASE WHEN back THEN 1 END) AS backward
FROM (SELECT *, "timestamp" < lag("timestamp") OVER (PARTITION BY topic, "partition"
                                                     ORDER BY "offset") AS back
      FROM topic_messages)
GROUP BY topic, "partition"
"""

COMPACT_CHANGELOG_SQL = """
SELECT user_id, day, package, active_time, batch_id, written_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, day, package
    ORDER BY batch_id DESC, written_at DESC, active_time DESC NULLS LAST) AS r
  FROM daily_usage_store)
WHERE r = 1"""

MERGE_DAILY_TOTALS_SQL = USAGE_ROWS_CTE + """, new AS (
  SELECT user_id, day, package, sum(active_time)::BIGINT AS active_time
  FROM usage GROUP BY user_id, day, package),
stored AS (""" + COMPACT_CHANGELOG_SQL + """)
SELECT coalesce(n.user_id, s.user_id) AS user_id, coalesce(n.day, s.day) AS day,
       coalesce(n.package, s.package) AS package,
       CASE WHEN n.k THEN n.active_time ELSE s.active_time END AS active_time,
       CASE WHEN n.k THEN 'new' ELSE 'stored' END AS origin
FROM (SELECT *, true AS k FROM new) n FULL JOIN stored s
  ON n.user_id IS NOT DISTINCT FROM s.user_id AND n.day IS NOT DISTINCT FROM s.day
 AND n.package IS NOT DISTINCT FROM s.package"""

REPORT_LATENESS_HISTOGRAM_SQL = """
SELECT CAST(arrived AS DATE) AS arrival_date, bucket, count(*) AS reports FROM (
  SELECT arrived, CASE
    WHEN endtime IS NULL THEN 'unknown'
    WHEN epoch_us(arrived) - epoch_us(endtime) < 0 THEN 'ahead'
    WHEN epoch_us(arrived) - epoch_us(endtime) < 60000000 THEN 'under_1m'
    WHEN epoch_us(arrived) - epoch_us(endtime) < 600000000 THEN '1m_10m'
    WHEN epoch_us(arrived) - epoch_us(endtime) < 3600000000 THEN '10m_1h'
    WHEN epoch_us(arrived) - epoch_us(endtime) < 86400000000 THEN '1h_24h'
    ELSE 'over_24h' END AS bucket
  FROM usage_reports)
GROUP BY 1, 2"""

IMPOSSIBLE_DAILY_USAGE_SQL = USAGE_ROWS_CTE + """
SELECT user_id, day, sum(active_time)::BIGINT AS active_time, count(DISTINCT package) AS packages
FROM usage GROUP BY user_id, day HAVING sum(active_time) > 86400"""

# The reason a parsed report is invalid, as in ``quarantine_reason``; needs ``parsed``.
_REASON = """
  CASE
    WHEN state = 'blank' THEN 'blank'
    WHEN state = 'corrupt' THEN 'malformed'
    WHEN state = 'null' OR (json_type(line, '$.userId') IS NULL
         AND json_type(line, '$.day') IS NULL
         AND json_type(line, '$.begintime') IS NULL
         AND json_type(line, '$.endtime') IS NULL
         AND json_type(line, '$.data') IS NULL) THEN 'empty'
    WHEN user_id IS NULL OR day IS NULL OR begin_time IS NULL OR end_time IS NULL
         THEN 'missing_field'
    WHEN coalesce(list_bool_or(list_transform(apps, lambda a: a.package IS NULL
                                                   OR a.active_time IS NULL)), false)
         THEN 'bad_entry'
  END"""

# A map from package to active time where the last entry of a package wins.
_LAST_WINS_MAP = """coalesce(map_from_entries(list_transform(list_filter(
    list_transform({l}, lambda x, i: {{'x': x, 'i': i}}),
    lambda y: y.x.{p} IS NOT NULL AND NOT coalesce(list_bool_or(list_transform(
        list_slice({l}, y.i + 1, len({l})), lambda z: z.{p} = y.x.{p})), false)),
    lambda y: {{'k': y.x.{p}, 'v': y.x.{v}}})), MAP {{}}::MAP(VARCHAR, BIGINT))"""

REPORT_WIDE_ROW_SQL = """
SELECT userId AS user_id, day, endtime AS end_time, source_file, """ + _LAST_WINS_MAP.format(
    l="data", p="package", v="activetime") + """ AS apps
FROM usage_reports"""

REPORT_PACKAGE_COLUMNS_SQL = """
SELECT user_id, day, end_time, apps['com.app0'] AS app0, apps['com.app1'] AS app1,
       apps['com.app9'] AS app9
FROM (""" + REPORT_WIDE_ROW_SQL + ")"

SINK_PARTITION_CALLBACK_SQL = REPORT_WIDE_ROW_SQL

SINK_REPORT_ARCHIVE_SQL = """
SELECT userId AS user_id, day, endtime AS end_time, arrived AS arrival_time, source_file,
       """ + _LAST_WINS_MAP.format(l="data", p="package", v="activetime") + """ AS apps
FROM usage_reports"""

ROW_KEYS_SQL = """
SELECT epoch_ms(window_start)::VARCHAR || '_' || to_json([user_id, day, package])::VARCHAR
         AS row_key, window_start, user_id, day, package, active_time
FROM (""" + USER_APP_USAGE_SLIDING_SQL + ")"

TO_CELLS_SQL = """
SELECT row_key, 'info' AS family, cell.q AS qualifier, cell.v AS value FROM (
  SELECT to_json([user_id, day, package])::VARCHAR AS row_key,
         unnest([{'q': 'userId', 'v': user_id}, {'q': 'day', 'v': day},
                 {'q': 'packagename', 'v': package},
                 {'q': 'activetime', 'v': active_time::VARCHAR}]) AS cell
  FROM (""" + USER_APP_USAGE_DAILY_SQL + """))
WHERE cell.v IS NOT NULL"""

_PARSED_TOPIC = ("""WITH src AS (
  SELECT key, topic, "partition", "offset", "timestamp", timestampType, value,
         decode(value) AS line
  FROM topic_messages),""" + _PARSE_STEPS)

DECODE_ENVELOPE_SQL = _PARSED_TOPIC + """
SELECT key, topic, "partition", "offset", "timestamp", timestampType,
       CASE WHEN value IS NOT NULL THEN {'user_id': user_id, 'day': day,
         'begin_time': begin_time, 'end_time': end_time, 'apps': apps,
         'corrupt_record': corrupt_record} END AS report
FROM parsed"""

_TOPIC_USAGE = """, usage AS (
  SELECT user_id, day, end_time, a.package AS package, a.active_time AS active_time
  FROM (SELECT *, unnest(apps) AS a FROM parsed WHERE value IS NOT NULL {where}))
"""

DEDUP_USER_DAILY_USAGE_FROM_TOPIC_SQL = (
    _PARSED_TOPIC + _TOPIC_USAGE.format(where="""AND ("topic", "partition", "offset") IN (
      SELECT ("topic", "partition", "offset") FROM (""" + DEDUP_REDELIVERED_MESSAGES_SQL + "))")
    + """
SELECT user_id, day, package, sum(active_time)::BIGINT AS active_time
FROM usage GROUP BY user_id, day, package""")

USER_TRAILING_HOUR_UPDATES_SQL = (
    _PARSED_TOPIC + _TOPIC_USAGE.format(where="AND topic = 'behavior'") + ", "
    + _WINDOWS.format(d=3600, s=120) + """
SELECT window_start, window_end, user_id, day, package, sum(active_time)::BIGINT AS active_time
FROM windowed GROUP BY window_start, window_end, user_id, day, package""")

HOURLY_REPORT_ARCHIVE_SQL = _PARSED_TOPIC + """, valid AS (
  SELECT * FROM parsed WHERE topic = 'behavior' AND value IS NOT NULL AND (""" + _REASON + """
  ) IS NULL)
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 3600) AS window_end, topic,
       "partition", "offset", user_id, day, end_time, """ + _LAST_WINS_MAP.format(
    l="apps", p="package", v="active_time") + """ AS apps
FROM (SELECT (epoch_us("timestamp") // 1000000 // 60 - i) * 60 AS ws, *
      FROM valid, range(60) t(i))
WHERE epoch_us("timestamp") < (ws + 3600) * 1000000"""

_LINE_USAGE = """, usage AS (
  SELECT user_id, day, end_time, a.package AS package, a.active_time AS active_time
  FROM (SELECT *, unnest(apps) AS a FROM parsed {where}))
"""


def _line_windows(d: int, s: int, keys: str, where: str = "") -> str:
    return (_PARSED_LINES + _LINE_USAGE.format(where=where) + ", " + _WINDOWS.format(d=d, s=s)
            + f"SELECT window_start, window_end, {keys}, sum(active_time)::BIGINT AS active_time "
            f"FROM windowed GROUP BY window_start, window_end, {keys}")


USER_DAILY_USAGE_UPDATES_SQL = _line_windows(120, 60, "user_id, day, package")
APP_USAGE_MONITOR_SQL = _line_windows(300, 60, "package")
DAY_USAGE_SNAPSHOTS_SQL = _line_windows(
    3600, 60, "day, package", "WHERE starts_with(file_name, '2025-03-10')")

READ_TOPIC_LATEST_SQL = """
SELECT decode(key) AS key, decode(value) AS value, topic, "partition", "offset", "timestamp"
FROM topic_messages WHERE false"""

CONTINUOUS_JOB_RUNNER_SQL = ("""WITH src AS (
  SELECT line FROM log_lines
  UNION ALL SELECT decode(value) AS line FROM topic_messages WHERE value IS NOT NULL),"""
    + _PARSE_STEPS + _LINE_USAGE.format(where="") + """
SELECT user_id, day, package, sum(active_time)::BIGINT AS active_time
FROM usage GROUP BY user_id, day, package""")

APP_RETENTION_NEXT_DAY_SQL = USAGE_ROWS_CTE + """, base AS (
  SELECT DISTINCT package, day, user_id FROM usage
  WHERE package IS NOT NULL AND day IS NOT NULL AND user_id IS NOT NULL),
dated AS (
  SELECT *, CASE WHEN strftime(try_strptime(day, '%Y-%m-%d'), '%Y-%m-%d') = day
                 THEN strftime(try_strptime(day, '%Y-%m-%d') + INTERVAL 1 DAY, '%Y-%m-%d')
            END AS next_day
  FROM base)
SELECT a.package, a.day, count(*) AS users,
       CASE WHEN any_value(a.next_day) IS NOT NULL THEN count(b.user_id) END AS retained,
       CASE WHEN any_value(a.next_day) IS NOT NULL THEN count(b.user_id) / count(*) END AS rate
FROM dated a LEFT JOIN base b
  ON b.package = a.package AND b.user_id = a.user_id AND b.day = a.next_day
GROUP BY a.package, a.day"""

APP_PEAK_HOUR_SQL = USAGE_ROWS_CTE + """, h AS (
  SELECT package, hour(end_time) AS hour, sum(active_time)::BIGINT AS active_time
  FROM usage WHERE package IS NOT NULL AND end_time IS NOT NULL GROUP BY 1, 2)
SELECT package, arg_min(hour, (-active_time, hour)) AS peak_hour,
       max(active_time) AS peak_time, sum(active_time)::BIGINT AS total_time
FROM h WHERE active_time IS NOT NULL GROUP BY package"""

APP_NEW_USERS_DAILY_SQL = USAGE_ROWS_CTE + """, base AS (
  SELECT DISTINCT package, day, user_id FROM usage
  WHERE package IS NOT NULL AND day IS NOT NULL AND user_id IS NOT NULL),
firsts AS (SELECT user_id, package, min(day) AS day FROM base GROUP BY user_id, package)
SELECT b.package, b.day, count(*) AS users,
       count(f.user_id) AS new_users
FROM base b LEFT JOIN firsts f
  ON f.user_id = b.user_id AND f.package = b.package AND f.day = b.day
GROUP BY b.package, b.day"""

LAST_HOUR_REPORTS_SQL = """
SELECT as_of, userId AS user_id, day, endtime AS end_time, arrived AS arrival_time, source_file,
       """ + _LAST_WINS_MAP.format(l="data", p="package", v="activetime") + """ AS apps
FROM usage_reports, (SELECT date_trunc('minute', max(arrived)) + INTERVAL 1 MINUTE AS as_of
                     FROM usage_reports)
WHERE arrived >= as_of - INTERVAL 60 MINUTE AND arrived < as_of"""

LONG_RUNNING_USER_USAGE_SQL = USER_APP_USAGE_SLIDING_SQL.replace("FROM usage_reports", """FROM (
  SELECT * FROM usage_reports
  WHERE coalesce(abs(epoch_us(endtime) - epoch_us(arrived)) <= 24 * 3600000000, true)) r""")

USER_DAILY_USAGE_MINUTES_CAPPED_SQL = """
WITH app AS (
  SELECT userId AS user_id, day, epoch_us(endtime) - epoch_us(begintime) AS span,
         unnest(data).activetime AS active_time FROM usage_reports),
flagged AS (
  SELECT *, CASE WHEN span >= 0 AND active_time::HUGEINT * 1000000 > span + 10000000
                 THEN active_time END AS high FROM app)
SELECT user_id, day, sum(active_time)::BIGINT AS active_time,
       coalesce(sum(high), 0)::BIGINT AS flagged_time, count(high) AS flagged_entries,
       (sum(active_time)::BIGINT - coalesce(sum(high), 0)::BIGINT) / 60 AS minutes
FROM flagged GROUP BY user_id, day"""

RECONCILE_DAILY_TOTALS_SQL = """
WITH stored AS (""" + COMPACT_CHANGELOG_SQL + """),
found AS (""" + USER_APP_USAGE_DAILY_SQL + """),
both_sides AS (
  SELECT coalesce(s.user_id, f.user_id) AS user_id, coalesce(s.day, f.day) AS day,
         coalesce(s.package, f.package) AS package,
         CASE WHEN s.k IS NULL THEN 'missing' WHEN f.k IS NULL THEN 'extra'
              WHEN s.active_time IS DISTINCT FROM f.active_time THEN 'different' END AS finding,
         s.active_time AS stored_time, f.active_time AS recomputed_time
  FROM (SELECT *, 1 AS k FROM stored) s FULL JOIN (SELECT *, 1 AS k FROM found) f
    ON s.user_id IS NOT DISTINCT FROM f.user_id AND s.day IS NOT DISTINCT FROM f.day
   AND s.package IS NOT DISTINCT FROM f.package)
SELECT *, recomputed_time - stored_time AS difference FROM both_sides WHERE finding IS NOT NULL"""

HEAVY_USE_ALERTS_SQL = _PARSED_LINES + """, line_time AS (
  SELECT user_id, day, file_name, line_no, modified,
         coalesce(list_sum(list_transform(apps, lambda a: a.active_time)), 0) AS t
  FROM parsed WHERE user_id IS NOT NULL),
running AS (
  SELECT *, sum(t) OVER (PARTITION BY user_id, day ORDER BY modified, file_name, line_no
                         ROWS UNBOUNDED PRECEDING)::BIGINT AS active_time
  FROM line_time),
beyond AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, day
                               ORDER BY modified, file_name, line_no) AS r
  FROM running WHERE active_time > 14400)
SELECT user_id, day, file_name, line_no, modified AS arrival_time, active_time
FROM beyond WHERE r = 1"""

APP_RECOMMENDATIONS_SQL = USAGE_ROWS_CTE + """, past AS (
  SELECT DISTINCT user_id, package FROM usage
  WHERE user_id IS NOT NULL AND package IS NOT NULL AND day < '2025-03-24'),
ranked AS (SELECT package, count(*) AS users FROM past GROUP BY package),
fresh AS (
  SELECT u.user_id, r.package,
         row_number() OVER (PARTITION BY u.user_id ORDER BY r.users DESC, r.package)::INTEGER
           AS "rank"
  FROM (SELECT DISTINCT user_id FROM past) u CROSS JOIN ranked r
  WHERE NOT EXISTS (SELECT 1 FROM past p WHERE p.user_id = u.user_id AND p.package = r.package))
SELECT user_id, "rank", package FROM fresh WHERE "rank" <= 10"""

DAILY_TOTAL_REVISIONS_SQL = """
WITH usage AS (
  SELECT arrived::DATE AS as_of, day, e.package AS package, e.activetime AS t
  FROM (SELECT arrived, day, unnest(data) AS e FROM usage_reports)),
dates AS (SELECT DISTINCT as_of FROM usage),
snapshots AS (
  SELECT d.as_of, day, package, sum(t)::BIGINT AS active_time
  FROM dates d JOIN usage u ON u.as_of <= d.as_of GROUP BY ALL),
beside AS (
  SELECT s.as_of, s.day, s.package, s.active_time, p.active_time AS previous_time,
         p.as_of IS NULL AS is_new
  FROM snapshots s LEFT JOIN snapshots p
  ON p.as_of = (SELECT max(as_of) FROM dates d WHERE d.as_of < s.as_of)
     AND p.day IS NOT DISTINCT FROM s.day AND p.package IS NOT DISTINCT FROM s.package)
SELECT as_of, day, package, active_time, previous_time FROM beside
WHERE is_new OR active_time IS DISTINCT FROM previous_time"""

_DATED_CTE = USAGE_ROWS_CTE + """, dated AS (
  SELECT *, date_trunc('week', try_strptime(day, '%Y-%m-%d'))::DATE AS week_start FROM usage
  WHERE user_id IS NOT NULL AND strftime(try_strptime(day, '%Y-%m-%d'), '%Y-%m-%d') = day)"""

APP_CHURN_WEEKLY_SQL = _DATED_CTE + """, seen AS (
  SELECT DISTINCT package, user_id, week_start FROM dated WHERE package IS NOT NULL)
SELECT a.package, (a.week_start + 7)::DATE AS week_start, count(*) AS users_before,
       count(*) FILTER (b.user_id IS NULL) AS lost,
       count(*) FILTER (b.user_id IS NULL) / count(*) AS rate
FROM seen a LEFT JOIN seen b
  ON b.package = a.package AND b.user_id = a.user_id AND b.week_start = a.week_start + 7
WHERE a.week_start + 7 <= (SELECT max(week_start) FROM seen) GROUP BY a.package, a.week_start"""

USER_WEEKLY_DIGEST_SQL = _DATED_CTE + """, weeks AS (
  SELECT user_id, week_start, sum(active_time)::BIGINT AS active_time,
         count(DISTINCT day) AS active_days FROM dated GROUP BY ALL),
apps AS (
  SELECT user_id, week_start, package, sum(active_time)::BIGINT AS t FROM dated
  WHERE package IS NOT NULL GROUP BY user_id, week_start, package HAVING sum(active_time) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, week_start ORDER BY t DESC, package) = 1)
SELECT w.user_id, w.week_start, w.active_time, w.active_days, a.package AS top_package,
       a.t AS top_time, p.active_time AS previous_time
FROM weeks w LEFT JOIN apps a USING (user_id, week_start)
LEFT JOIN weeks p ON p.user_id = w.user_id AND p.week_start = w.week_start - 7"""


USER_REPORTED_PERIODS_SQL = """WITH spans AS (
  SELECT userId AS user_id, begintime AS s, endtime AS e, count(*) AS n FROM usage_reports
  WHERE userId IS NOT NULL AND begintime <= endtime GROUP BY ALL),
marked AS (
  SELECT *, coalesce(s > max(e) OVER (PARTITION BY user_id ORDER BY s, e
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)::INT AS opens FROM spans),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY s, e
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS period FROM marked)
SELECT user_id, min(s) AS period_start, max(e) AS period_end, sum(n)::BIGINT AS reports
FROM numbered GROUP BY user_id, period"""
