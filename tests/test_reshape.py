"""Reshaping reports, keys, cells and topic envelopes match their SQL statement."""

import pytest
from usagelens.operators import reshape
from usagelens.plans import expected_sql as X
from usagelens.plans import queries as Q
from usagelens.schema import PARSED_REPORTS

from .conftest import assert_same

MAPS = "* REPLACE (list_sort(map_entries(apps)) AS apps)"

CASES = [
    ("explode", Q.explode_apps, X.EXPLODE_APPS_SQL, "*"),
    ("pairs", Q.report_app_pairs, X.REPORT_APP_PAIRS_SQL, "*"),
    ("wide_row", Q.report_wide_row, X.REPORT_WIDE_ROW_SQL, MAPS),
    ("package_columns", Q.report_package_columns, X.REPORT_PACKAGE_COLUMNS_SQL, "*"),
    ("row_keys", Q.row_keys, X.ROW_KEYS_SQL, "*"),
    ("to_cells", Q.to_cells, X.TO_CELLS_SQL, "*"),
    ("recent_reports", Q.recent_reports, X.RECENT_REPORTS_SQL, "*"),
    ("decode_envelope", Q.decode_envelope, X.DECODE_ENVELOPE_SQL, "*"),
    ("dedup_usage", Q.dedup_user_daily_usage_from_topic,
     X.DEDUP_USER_DAILY_USAGE_FROM_TOPIC_SQL, "*"),
]


@pytest.mark.parametrize("name,query,sql,projection", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, tables, scratch, name, query, sql, projection):
    assert assert_same(query(spark, tables), sql, tables, scratch, projection) > 0


def test_wide_row_last_entry_wins_and_user_stays_outside(spark):
    rows = [("7", "d", None, None, [(1, "a"), (2, "userId"), (3, "a"), (4, None),
                                    (None, "b")], "f", None),
            ("8", "d", None, None, [], "f", None), ("9", "d", None, None, None, "f", None)]
    df = spark.createDataFrame(rows, PARSED_REPORTS)
    got = {r.user_id: r.apps for r in reshape.report_wide_row(df).collect()}
    assert got == {"7": {"userId": 2, "a": 3, "b": None}, "8": {}, "9": {}}


def test_package_columns_take_exact_names(spark):
    rows = [("7", "d", None, None, [(1, "com.app0"), (2, "COM.APP0"), (5, " com.app1"),
                                    (3, "com.app0")], "f", None)]
    df = spark.createDataFrame(rows, PARSED_REPORTS)
    got = reshape.report_package_columns(df, ["com.app0", "com.app1"]).first()
    assert (got.app0, got.app1) == (3, None)


def test_row_key_escapes_and_keeps_nulls(spark):
    from datetime import datetime

    from usagelens.functions.keys import row_key
    # Made-up values with a quote, a backslash and non-ASCII text.
    df = spark.createDataFrame([(datetime(2025, 3, 3, 11, 27), 'a"b\\', None, "é")],
                               "t timestamp, u string, d string, p string")
    key = df.select(row_key("t", "u", "d", "p")).first()[0]
    assert key == '1741001220000_["a\\"b\\\\",null,"é"]'
