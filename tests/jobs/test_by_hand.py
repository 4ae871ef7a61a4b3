"""Test jobs on small synthetic inputs against hand-computed results."""

import math

import pytest

from tabwright.plans.passengers.features import passenger_features
from tabwright.plans.survey.features import survey_features
from tabwright.runtime import create_local_df
from tabwright.sources.tables import SCHEMAS, table_path
from tabwright.streaming import messages
from tests.support import assert_same_rows


@pytest.fixture
def write_table(spark, tmp_path):
    """Provide a helper that writes a table as two files, with omitted columns null, and returns the data directory."""

    def write(table_name, **columns):
        n_rows = len(next(iter(columns.values())))
        rows = zip(
            *[columns.get(name, [None] * n_rows) for name in SCHEMAS[table_name].names],
            strict=True
        )
        create_local_df(spark, rows, SCHEMAS[table_name]).coalesce(2).write.parquet(
            table_path(str(tmp_path), table_name)
        )
        return str(tmp_path)

    return write


def test_survey_features_and_category_codes(spark, write_table, tmp_path):
    input_dir = write_table(
        "survey_answers",
        row_id=[1, 2, 3, 4],
        programme=["AI ", None, "CS", "AI"],
        took_ml=["yes", "unknown", "Yes", "no"],
        gender=["female", "male", None, "unknown"],
        chocolate=["b", "a", "b", "a"],
        birthday=["8.4.2000", "4.30.1998", "1990.1.1", "soon"],
        neighbours=[" 2 ", "1e1", "1,5", None],
        money=["-", "5", "much", None],
        random_number=["1", "2", "NaN", "9"],
        bedtime=["23:30", "at 1:15", "late", None],
        good_day_1=["sun", "food", "sun", "food"],
        good_day_2=["sleep", None, "sun", "tea"],
        stress=["25", "101", "50.5", "26"],
    )
    actual = (
        survey_features(spark, input_dir, str(tmp_path / "out"))
        .orderBy("row_id")
        .toArrow()
        .to_pydict()
    )
    expected = {
        "programme": [0, None, 2, 0],
        "took_ml": [1, 0, None, 0],
        "gender": [1, 0, None, 0],
        "chocolate": [0, 1, 0, 1],
        "age": [20, 21, 30, 21],
        "neighbours": [2, 10, None, None],
        "money": [0, 5, 2, 2],
        "random_number": [1, 2, None, 9],
        "bedtime": [23, 1, 0, 0],
        "good_day_1": [0, 1, 0, 1],
        "good_day_2": [2, None, 0, 4],
        "stress": [25, 26, 50.5, 26],
        "stress_class": [0, 1, 2, 1],
    }
    assert {name: actual[name] for name in expected} == expected
    codes = {
        row.answer: row.code
        for row in spark.read.parquet(str(tmp_path / "out" / "codes"))
        .dropna()
        .collect()
    }
    assert codes == {
        "AI": 0,
        "CS": 2,
        "b": 0,
        "a": 1,
        "sun": 0,
        "food": 1,
        "sleep": 2,
        "tea": 4,
    }


def test_passenger_features(spark, write_table):
    write_table(
        "passengers_test",
        passenger_id=[1],
        pclass=[1],
        sex=["male"],
        embarked=["q"],
        fare=[251.0],
    )
    input_dir = write_table(
        "passengers",
        passenger_id=[1, 2, 3, 4, 5],
        survived=[0, 1, 1, 0, 1],
        pclass=[1, 1, 1, 2, 3],
        sex=["male", "male", "male", "female", "Female"],
        age=[16.9, 50.0, None, None, 65.0],
        fare=[None, 7.91, 31.5, None, 8.0],
        embarked=["S", "C", None, "C", "S"],
    )
    expected = [
        ("passengers", 1, 0, 1, 0, 0, 1, None),
        ("passengers", 2, 1, 1, 0, 3, 2, 0),
        ("passengers", 3, 1, 1, 0, 2, 2, 3),
        ("passengers", 4, 0, 2, 1, None, 2, 3),
        ("passengers", 5, 1, 3, None, 4, 1, 1),
        ("passengers_test", 1, None, 1, 0, None, None, 5),
    ]
    assert_same_rows(passenger_features(spark, input_dir), expected)


EXPECTED_MONTHLY_BOOKINGS = [("2019-01", 3, 2), ("2019-02", 2, 1), ("unknown", 1, 1)]
EXPECTED_RANKING = [
    (1, 8, 1, 1),
    (1, 7, 2 / 3, 2),
    (1, 6, None, 3),
    (1, 9, None, 4),
    (2, 9, None, 1),
]


def test_streaming_spam_token_counts_and_predictions(spark, write_table):
    texts = ["hi hi you", "win you", "win win new", None]
    input_dir = write_table(
        "messages", row_id=[1, 2, 3, 4], label=["ham", "spam", None, "Spam"], text=texts
    )
    expected_counts = [
        ("ham", "hi", 2, 1),
        ("ham", "you", 1, 1),
        ("spam", "win", 1, 1),
        ("spam", "you", 1, 1),
    ]
    assert_same_rows(
        messages.stream_spam_token_counts(spark, input_dir), expected_counts
    )
    expected_probs = [
        (1, "ham", 1 / 2 * 3 / 5 * 3 / 5 * 2 / 5),
        (2, "spam", 1 / 8),
        (3, "spam", 1 / 8),
        (4, "ham", 1 / 2),
    ]
    assert_same_rows(
        messages.stream_spam_filter(spark, input_dir),
        [(*row, math.log(prob)) for *row, prob in expected_probs],
    )
