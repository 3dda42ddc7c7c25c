import math
import re

import pytest
from pyspark.sql import functions as F

from tests.awkward_fleet import MESSAGES
from tests.support import ts_at, make_df, rows_of
from tocsin.functions import clock, text
from tocsin.functions.documents import with_parsed_json
from tocsin.functions.issues import ISSUE_PATTERNS, with_flags, with_severity
from tocsin.functions.labels import LabelMatcher, format_labels
from tocsin.functions.numbers import parse_number
from tocsin.functions.signatures import with_signature


def evaluate_expression(spark, data_type, values, expression):
    """Evaluate the expression with ``values`` as column ``x`` and return the results."""
    df = make_df(spark, f"x {data_type}", [{"x": value} for value in values])
    return [row["y"] for row in rows_of(df.select(expression.alias("y")))]


def make_messages_df(spark, messages):
    return make_df(
        spark, "message string", [{"message": message} for message in messages]
    )


def test_strip_removes_only_surrounding_unicode_whitespace(spark):
    values = ["\t a b\r\n", "\xa0\u3000x \x85", "  ", "\u200bx", None]
    assert evaluate_expression(spark, "string", values, text.strip("x")) == [
        "a b",
        "x",
        "",
        "\u200bx",
        None,
    ]


def test_format_fixed_matches_python_rounding(spark):
    values = [0.25, 0.35, 1234567.05, -2.5, 85.0]
    assert evaluate_expression(spark, "double", values, text.format_fixed("x", 1)) == [
        f"{value:.1f}" for value in values
    ]


def test_sql_literal_escapes_quotes_backslashes_and_variables(spark):
    raw_text = r"it's \d \\ ${spark.master} 100% " + '"\n'
    assert spark.range(1).selectExpr(text.sql_literal(raw_text)).first()[0] == raw_text


def test_time_rounding_is_exact_at_boundaries_and_before_epoch(spark):
    nanos = [300 * 10**9 - 1, 300 * 10**9, -1]
    assert evaluate_expression(
        spark, "bigint", nanos, F.unix_seconds(clock.period_end("x", 300))
    ) == [300, 600, 0]
    assert evaluate_expression(
        spark, "bigint", nanos, F.unix_micros(clock.from_nanos("x"))
    ) == [299_999_999, 300_000_000, -1]
    assert evaluate_expression(
        spark, "timestamp", [ts_at(0), ts_at(0.000001)], clock.ceil_time("x", 60)
    ) == [ts_at(0), ts_at(60)]


def test_utc_date_and_formatting_ignore_session_time_zone(spark):
    assert evaluate_expression(
        spark, "timestamp", [ts_at(59.9)], clock.format_utc("x")
    ) == ["2025-03-11 23:00:59"]
    assert evaluate_expression(
        spark, "timestamp", [ts_at(59.9)], clock.utc_date("x")
    ) == [ts_at(0).date()]


def test_parse_epoch_seconds_rounds_to_nearest_millisecond(spark):
    values = ["1.7417340000006E9", "1741734000", "NaN", "soon", "1e40", None]
    assert evaluate_expression(
        spark, "string", values, clock.parse_epoch_seconds(F.col("x"))
    ) == [ts_at(0.001), ts_at(0), *[None] * 4]


def test_parse_number_handles_valid_and_invalid_strings(spark):
    values = ["1.5", "-2e-1", "+Inf", "-Inf", "NaN", "", "1d", "0x1p3"]
    assert evaluate_expression(spark, "string", values, parse_number(F.col("x"))) == [
        1.5,
        -0.2,
        math.inf,
        -math.inf,
        *[None] * 4,
    ]


def test_format_labels_sorts_by_name_and_skips_empty_labels(spark):
    label_maps = [{"a-b": "1", "a": "2", "c": "", "d": None}, {}, None]
    assert evaluate_expression(
        spark, "map<string,string>", label_maps, format_labels("x")
    ) == ["a=2,a-b=1", "", ""]


def test_matchers_anchor_patterns_and_treat_missing_labels_as_empty(spark):
    values = ["api", "api2", "db", "db\n", None]
    assert evaluate_expression(
        spark, "string", values, LabelMatcher("x", "=~", "api|db").holds_for(F.col("x"))
    ) == [
        True,
        False,
        True,
        False,
        False,
    ]
    assert evaluate_expression(
        spark, "string", values, LabelMatcher("x", "!=", "").holds_for(F.col("x"))
    ) == [True] * 4 + [False]
    with pytest.raises(ValueError, match="unknown label test"):
        LabelMatcher("x", "<", "a").holds_for(F.col("x"))


def test_json_parsing_requires_single_complete_object_matching_schema(spark):
    # Synthetic, intentionally invalid JSON bodies.
    invalid_bodies = [
        '{"a":[1]',
        '{"a":[1]} x',
        '{"a":[1]},{"a":[2]}',
        '{"a":[1]}]}',
        "{'a':[1]}",
        '{"a":"x"}',
        '[{"a":[1]}]',
        "null",
        "",
        None,
    ]
    valid_bodies = [' {"a":[1],"error":"extra"}\n', "{}"]
    parsed_df = with_parsed_json(
        make_df(
            spark,
            "body string",
            [{"body": body} for body in valid_bodies + invalid_bodies],
        ),
        "body",
        "a array<int>",
    )
    assert [row["document"] for row in rows_of(parsed_df)] == [
        {"a": [1]},
        {"a": None},
        *[None] * len(invalid_bodies),
    ]


def test_flags_match_python_regex_results(spark):
    phrases = (
        "exception;traceback;an error;terror;critical;fatal;panic;warn;warning;warned;connect x failed;"
        "connection refused;no route to host;network is unreachable;timeout;timed out;deadline exceeded;"
        "out of memory;oomkilled;memoryerror;cannot allocate;segmentation fault;segfault;signal 11;"
        "permission denied;access denied;eacces;no space left;disk full;i/o error;input/output error;"
        "http 404;http 200;statuscode:5٤٢;restarting;container x restart;restart the container;"
        'file "x.py", line 7;[tcp @ 1];tcp://h refused'
    ).split(";")
    unicode_case_map = str.maketrans({"s": "ſ", "k": "\N{KELVIN SIGN}", "i": "İ"})
    messages = MESSAGES + [
        variant
        for phrase in phrases
        for variant in (phrase, phrase.upper(), phrase.translate(unicode_case_map))
    ]
    flagged_rows = rows_of(with_flags(make_messages_df(spark, messages)))
    for name, pattern in ISSUE_PATTERNS.items():
        expected = [
            int(bool(re.search(pattern.regex, message, re.IGNORECASE)))
            for message in messages
        ]
        assert [row[name] for row in flagged_rows] == expected, name
        assert any(expected), name


def test_flags_support_custom_patterns(spark):
    flagged_df = with_flags(
        make_messages_df(spark, ["Can't RENEW", "fine"]),
        {"is_certificate": r"can't renew$"},
    )
    assert [row["is_certificate"] for row in rows_of(flagged_df)] == [1, 0]


def test_highest_priority_flag_determines_severity(spark):
    messages = [
        "fatal error",
        "segfault error",
        "error timeout",
        "warn",
        "disk full, permission denied",
        "",
    ]
    rows = rows_of(with_severity(with_flags(make_messages_df(spark, messages))))
    assert [row["severity"] for row in rows] == [
        "CRITICAL",
        "EXCEPTION",
        "ERROR",
        "WARNING",
        "INFO",
        "INFO",
    ]


def test_signatures_apply_masks_in_order_and_normalize_whitespace(spark):
    expected = {
        "Connection to 10.0.0.1:555 failed": "Connection to <IP> failed",
        "at 0x1F v2 took 3.5\t\xa0ms ٤٢": "at <HEX> v2 took <NUM>.<NUM> ms <NUM>",
        "say \"a b' and 'c\nd'": "say <STR> and 'c d'",
        "": "",
    }
    assert {
        row["message"]: row["signature"]
        for row in rows_of(with_signature(make_messages_df(spark, expected)))
    } == expected
