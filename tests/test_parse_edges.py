"""Lenient and strict parsing of odd report lines, one oddity at a time."""

import pytest

from usagelens.operators import decoding

# Made-up report lines for the test. BASE is a valid report; each case changes one thing.
BASE = ('{"userId": "7", "day": "2025-03-10", "begintime": 1741554000, '
        '"endtime": 1741554600, "data": [{"package": "com.a", "activetime": 30}]}')


def _parse(spark, *lines):
    df = spark.createDataFrame([("f.log", i + 1, line) for i, line in enumerate(lines)],
                               "file_name string, line_no int, line string")
    return {r.line_no: r for r in decoding.parse_reports_lenient(df).collect()}


def _reasons(spark, *lines):
    df = spark.createDataFrame([("f.log", i + 1, line) for i, line in enumerate(lines)],
                               "file_name string, line_no int, line string")
    return {r.line_no: r.reason for r in decoding.bad_lines(decoding.validated(df)).collect()}


def test_numbers_quoted_or_not_and_units(spark):
    got = _parse(spark, BASE,
                 BASE.replace('"7"', "7").replace("1741554600", '"1741554600"')
                 .replace('"activetime": 30', '"activetime": "30"'),
                 BASE.replace("1741554600", "1741554600000"),
                 BASE.replace('"userId"', '"extra": {"x": [1]}, "userId"'))
    assert got[1].user_id == got[2].user_id == "7"
    assert got[1].end_time == got[2].end_time == got[3].end_time
    assert got[1].apps == got[2].apps == got[4].apps
    assert all(r.corrupt_record is None for r in got.values())


@pytest.mark.parametrize("line", ['{"userId": "7", "data": [{"package": "a"', "[1]",
                                  '{"userId": "7", "data": "x"}', '"text"', "42"])
def test_malformed_lines_keep_the_text(spark, line):
    r = _parse(spark, line)[1]
    assert r.corrupt_record == line
    assert (r.user_id, r.day, r.begin_time, r.end_time, r.apps) == (None,) * 5
    assert _reasons(spark, line) == {1: "malformed"}


@pytest.mark.parametrize("behind", ['],"x":[1', '],"reports":[{}', '],"whole_line":true}', "]}", "] , 5", "}",
                                    '],"reports":[' + BASE, " " + BASE, "," + BASE])
def test_text_behind_a_report_makes_the_line_corrupt(spark, behind):
    r = _parse(spark, BASE + behind)[1]
    assert r.corrupt_record == BASE + behind and r.user_id is None and r.apps is None
    assert _reasons(spark, BASE + behind) == {1: "malformed"}


@pytest.mark.parametrize("line,reason", [("", "blank"), ("   ", "blank"), ("null", "empty"),
                                         ("{}", "empty")])
def test_empty_lines_are_not_corrupt(spark, line, reason):
    r = _parse(spark, line)[1]
    assert r.corrupt_record is None and r.user_id is None and r.apps is None
    assert _reasons(spark, line) == {1: reason}


def test_entries_and_times_that_read_as_null(spark):
    got = _parse(spark,
                 BASE.replace('"activetime": 30', '"activetime": "x"'),
                 BASE.replace('"activetime": 30', '"activetime": 1.5'),
                 BASE.replace("1741554600", "99999999999999999"),
                 BASE.replace('"endtime": 1741554600, ', ""),
                 BASE.replace('"data": [{"package": "com.a", "activetime": 30}]', '"data": []'),
                 BASE.replace(', "data": [{"package": "com.a", "activetime": 30}]', ""))
    assert got[1].apps[0].active_time is None and got[2].apps[0].active_time is None
    assert got[3].end_time is None and got[4].end_time is None
    assert got[5].apps == [] and got[6].apps is None
    assert _reasons(spark, *[BASE.replace('"activetime": 30', '"activetime": "x"'),
                             BASE.replace("1741554600", "99999999999999999"),
                             BASE.replace('"data": [{"package": "com.a", "activetime": 30}]',
                                          '"data": []'),
                             BASE.replace(', "data": [{"package": "com.a", "activetime": 30}]',
                                          "")]) == {1: "bad_entry", 2: "missing_field"}


def test_case_space_and_non_ascii_are_kept(spark):
    line = BASE.replace('"7"', '" 7 "').replace('"com.a"', '"COM.ä "')
    r = _parse(spark, line)[1]
    assert r.user_id == " 7 " and r.apps[0].package == "COM.ä "


def test_strict_parse_reads_missing_data_as_empty(spark):
    df = spark.createDataFrame(
        [("f.log", 1, BASE), ("f.log", 2, BASE.replace(
            ', "data": [{"package": "com.a", "activetime": 30}]', ""))],
        "file_name string, line_no int, line string")
    got = {r.line_no: r.apps for r in decoding.parse_reports_strict(df).collect()}
    assert got == {1: [("com.a", 30)], 2: []}


def test_strict_parse_fails_on_a_bad_line(spark):
    df = spark.createDataFrame([("f.log", 1, BASE), ("f.log", 2, "{}")],
                               "file_name string, line_no int, line string")
    with pytest.raises(Exception, match=r"invalid report line f.log:2 \(empty\)"):
        decoding.parse_reports_strict(df).collect()


def test_only_one_whole_json_value_is_a_report(spark):
    report = '{"userId":"1","day":"d","begintime":1,"endtime":2,"data":[]}'
    lines = [report, report + report, report + "," + report, report + " x", report + "}",
             report + "]}", '{"userId":NaN}', report[:-1], "[" + report + "]", report + "  ",
             "null", "{}", "", "  ", "[1]", "1", None]
    df = spark.createDataFrame([("f", i, None, x) for i, x in enumerate(lines)],
                               "file_name string, line_no int, modified timestamp, line string")
    rows = {r.line_no: r for r in decoding.parse_reports_lenient(df).collect()}
    bad = {1, 2, 3, 4, 5, 6, 7, 8, 14, 15}
    assert {i for i, r in rows.items() if r.corrupt_record is not None} == bad
    assert all(rows[i].corrupt_record == lines[i] and rows[i].user_id is None for i in bad)
    assert rows[0].user_id == rows[9].user_id == "1"


def test_a_null_field_is_not_a_missing_one(spark):
    lines = ['{"userId": null}', '{"other": 1}', "{}", "null"]
    df = spark.createDataFrame([("f", i, None, x) for i, x in enumerate(lines)],
                               "file_name string, line_no int, modified timestamp, line string")
    reasons = {r.line_no: r.reason for r in decoding.bad_lines(decoding.validated(df)).collect()}
    assert reasons == {0: "missing_field", 1: "empty", 2: "empty", 3: "empty"}


def test_a_line_is_parsed_once(spark):
    df = spark.createDataFrame([("f", 1, None, "{}")],
                               "file_name string, line_no int, modified timestamp, line string")
    checked = decoding.validated(df)
    for result in (decoding.bad_lines(checked), decoding.valid_reports(checked),
                   decoding.parse_reports_strict(df), decoding.backfill_rows(df)):
        plan = result._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json") == 1
