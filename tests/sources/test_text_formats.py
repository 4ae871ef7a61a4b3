"""Tests for text formats. The malformed lines and the messages are synthetic."""

from tabwright.runtime import create_local_df
from tabwright.sources.ranking_text import (
    dense_features,
    parse_ranking_lines,
    read_svmlight,
    write_svmlight,
)
from tests.support import assert_same_rows


def test_parse_ranking_lines_validates_strictly(spark):
    valid = {
        " 1\tqid:07  0:.5 2:-1e2 # 3:x": (1, 7, [0.5, 0, -100]),
        "-0.5 qid:0#": (-0.5, 0, [0, 0, 0]),
    }
    malformed = [
        "1",
        "1 0:1",
        "x qid:1",
        "1e999 qid:1",
        "1 qid:-1",
        "1 qid:9223372036854775808",
        "1 qid:1 3:1",
        "1 qid:1 0:",
        "1 qid:1 1:1 1:1",
        "1 qid:1 1:1 0:1",
        "1 qid:1 0:nan",
        "1 qid:1 0:1:1",
        "1 qid:1 99999999999:1",
    ]
    lines_df = create_local_df(
        spark, zip([*valid, *malformed, "", " \t", " # note"]), "line string"
    )
    parsed_df = parse_ranking_lines(lines_df, 3).select(
        "line", "status", "label", "qid", dense_features(3)
    )
    expected = [(line, "ok", *fields) for line, fields in valid.items()]
    assert_same_rows(
        parsed_df,
        expected + [(line, "malformed", None, None, None) for line in malformed],
    )


def test_svmlight_round_trip_preserves_order_across_input_splits(spark, tmp_path):
    df = spark.range(900).selectExpr(
        "id", "id % 3 - 1 AS q", "1 AS y", "id / 7 AS a", "double(NULL) AS b"
    )
    write_svmlight(df.repartition(4), str(tmp_path / "out"), "y", "q", ["a", "b"], "id")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        result = read_svmlight(spark, str(tmp_path / "out"), 2).select(
            "qid", "line_no", dense_features(2)
        )
        assert_same_rows(
            result, [(n % 3 - 1, n // 3 + 1, [n / 7, 0]) for n in range(900)]
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
