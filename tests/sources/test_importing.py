"""Tests for table imports. The sales records, messages and corrupt workbook are synthetic."""

import pytest

from tabwright.__main__ import main
from tabwright.sources.importing import import_table, rejected_path
from tabwright.sources.tables import load_table
from tests.sources.test_workbooks import workbook
from tests.support import assert_same_rows, rows


def test_import_normalizes_headers_and_reports_missing_columns(spark, tmp_path):
    source_path = tmp_path / "sales.csv"
    source_path.write_text(
        "Id,Street,LotArea,OverallQual,TotalBsmtSF,1stFlrSF,GrLivArea,GarageCars,GarageArea,YrSold,SalePrice\n"
        "7,Gravel,9000,6,NA,800,1500,2,400,2017,150000\n"
    )
    main(["import", "houses", str(source_path), "--data", str(tmp_path)])
    assert rows(load_table(spark, str(tmp_path), "houses")) == [
        (7, 9000, 6, None, 800, 1500, 2, 400, 2017, 150000)
    ]
    with pytest.raises(ValueError, match="passenger_id, survived"):
        import_table(spark, "passengers", str(source_path), str(tmp_path))


def test_malformed_records_are_quarantined_and_reported(spark, tmp_path, capsys):
    (tmp_path / "words.csv").write_text("rank,Word\n1,the\n2,\n3,of,9\n")
    main(["import", "stop_words", str(tmp_path / "words.csv"), "--data", str(tmp_path)])
    assert rows(load_table(spark, str(tmp_path), "stop_words")) == [("the",)]
    quarantine_df = spark.read.parquet(rejected_path(str(tmp_path), "stop_words"))
    assert_same_rows(
        quarantine_df.drop("file_name"),
        [("2,", "missing_key"), ("3,of,9", "field_count")],
    )
    assert "rejected as missing_key: 1 records" in capsys.readouterr().out


def test_import_supports_multiline_messages(spark, tmp_path):
    (tmp_path / "inbox.csv").write_text(
        'label;text;note\nham;"see you;\nsoon";\nspam;win now;x\n'
    )
    imported_df = import_table(
        spark, "messages", str(tmp_path / "inbox.csv"), str(tmp_path)
    )
    assert_same_rows(
        imported_df, [(1, "ham", "see you;\nsoon"), (2, "spam", "win now")]
    )


def test_import_assigns_row_ids_across_workbooks_and_raises_on_corrupt_file(
    spark, tmp_path
):
    for name, value in (("b", 2), ("a", 1)):
        (tmp_path / f"{name}.xlsx").write_bytes(
            workbook(f"<row><c><v>{value}</v></c></row>" * 2)
        )
    imported_df = import_table(
        spark, "survey_answers", str(tmp_path), str(tmp_path / "first")
    )
    assert_same_rows(
        imported_df.select("row_id", "programme"),
        [(1, "1"), (2, "1"), (3, "2"), (4, "2")],
    )
    (tmp_path / "c.xlsx").write_bytes(b"cut")
    with pytest.raises(ValueError, match="c.xlsx"):
        import_table(spark, "survey_answers", str(tmp_path), str(tmp_path / "second"))
