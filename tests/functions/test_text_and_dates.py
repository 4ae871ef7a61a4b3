from datetime import date

from pyspark.sql.functions import array

from tabwright.functions.dates import (
    age_years,
    calendar_month,
    date_parts,
    parse_date,
    parse_timestamp,
)
from tabwright.functions.text import (
    extract_hour,
    normalize_text,
    remove_stop_words,
    tokenize,
    trim_trailing,
)
from tests.support import evaluate


def assert_maps(spark, expression, cases, data_type="string"):
    assert (
        dict(zip(cases, evaluate(spark, expression, list(cases), data_type))) == cases
    )


def test_trim_trailing_removes_only_trailing_ascii_spaces(spark):
    assert_maps(
        spark,
        trim_trailing("x"),
        {" a  ": " a", "a\t": "a\t", "a\xa0 ": "a\xa0", "  ": "", None: None},
    )


def test_tokenize_splits_on_unicode_whitespace(spark):
    cases = {
        " Hi,\thi\n\nhi\xa0é\u3000🙂 ": ["Hi,", "hi", "hi", "é", "🙂"],
        "a\u200bb": ["a\u200bb"],
        " ": [],
        None: [],
    }
    assert_maps(spark, tokenize("x"), cases)
    assert_maps(
        spark,
        remove_stop_words(tokenize("x"), ["the"]),
        {"The cat the cat": ["The", "cat", "cat"]},
    )


def test_normalize_text_preserves_unicode_letters(spark):
    assert_maps(
        spark,
        normalize_text("x"),
        {"ÉTÉ, Жук_2!\t½ 🙂": "été жук_2\t½ ", "?!": "", None: None},
    )


def test_extract_hour_parses_value_before_first_colon(spark):
    cases = {
        "23:30": 23,
        "at 9:00": 9,
        "11:00 pm": 11,
        "12-1:00": -1,
        "2 :15": 2,
        "123:4": 23,
        "x:10:5": 0,
    }
    assert_maps(
        spark, extract_hour("x"), cases | {"late": 0, ":30": 0, "a9:00": 0, None: 0}
    )
    assert_maps(spark, extract_hour("x", default=None), {"late": None})


def test_parse_date_uses_first_valid_format(spark):
    valid = {
        "3.4.1995": date(1995, 4, 3),
        "12.25.1995": date(1995, 12, 25),
        "1995.12.05": date(1995, 12, 5),
    }
    valid |= {
        "29.2.1996": date(1996, 2, 29),
        "10.10.1582": date(1582, 10, 10),
        "1.1.0995": date(995, 1, 1),
    }
    invalid = [
        "29.2.1997",
        "13.13.1995",
        "3.4.95",
        " 3.4.1995",
        "3-4-1995",
        "003.4.1995",
        "1.1.0000",
        "n/a",
        None,
    ]
    assert_maps(spark, parse_date("x"), valid | dict.fromkeys(invalid))


def test_age_increments_on_birthday(spark):
    cases = {
        date(1995, 4, 8): 25,
        date(1995, 4, 9): 24,
        date(2020, 4, 9): -1,
        None: None,
    }
    assert_maps(spark, age_years("x", date(2020, 4, 8)), cases, "date")


def test_parse_timestamp_is_strict_and_ignores_session_time_zone(spark):
    invalid = [
        "2019-02-29 10:00:00",
        "2019-3-1 10:00:00",
        "2019-03-01T10:00:00",
        "2019-03-01 24:00:00",
        "",
        None,
    ]
    valid = {"2019-03-31 23:59:59": "2019-03", "2019-03-10 02:30:00": "2019-03"}
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert_maps(
            spark,
            calendar_month(parse_timestamp("x")),
            valid | dict.fromkeys(invalid, "unknown"),
        )
        assert_maps(
            spark,
            array(*date_parts(parse_timestamp("x")).values()),
            {"2020-01-01 00:00:00": [2020, 1]},
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
