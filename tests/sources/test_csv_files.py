"""Tests for CSV ingestion. All records, including the malformed ones, are synthetic."""

import csv
import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from tabwright.sources.csv_files import import_csv_folder, read_csv
from tests.support import assert_same_rows, rows

SCHEMA = StructType().add("id", "long").add("price", "double").add("note", "string")


@pytest.mark.parametrize("multi_line", [False, True])
def test_read_csv_resolves_columns_from_each_file_header(spark, tmp_path, multi_line):
    (tmp_path / "a.csv").write_text("\ufeffid,price,note\n1,100,NULL\n\nNA,2.5,x\n")
    (tmp_path / "b.csv").write_bytes(b'note,extra,"price",id\r\nNaN,7,500,"5"\r\n\r\n')
    (tmp_path / "c.csv").write_text("price,note,id")
    result = read_csv(spark, str(tmp_path), multi_line=multi_line)
    assert result.schema == SCHEMA
    assert_same_rows(result, [(1, 100, None), (None, 2.5, "x"), (5, 500, None)])


@pytest.mark.parametrize("header", ["id,note", "id,price,price,note"])
def test_read_csv_rejects_missing_or_duplicate_columns(spark, tmp_path, header):
    (tmp_path / "a.csv").write_text("id,price,note\n")
    (tmp_path / "b.csv").write_text(header)
    with pytest.raises(ValueError, match="b.csv.*price"):
        read_csv(spark, str(tmp_path), schema=SCHEMA)


def test_read_csv_raises_on_malformed_record_unless_quarantined(spark, tmp_path):
    source_path = tmp_path / "in.csv"
    quarantine_path = str(tmp_path / "bad")
    source_path.write_text("id,price,note\n1,2,a\n2,12x,b\n")
    with pytest.raises(PySparkException, match="bad_value in .*in.csv: 2,12x,b"):
        read_csv(spark, str(source_path), schema=SCHEMA).count()
    assert rows(
        read_csv(spark, str(source_path), schema=SCHEMA, quarantine=quarantine_path)
    ) == [(1, 2, "a")]
    assert rows(spark.read.parquet(quarantine_path).drop("file_name")) == [
        ("2,12x,b", "bad_value")
    ]


def test_import_csv_folder_accepts_or_quarantines_every_record(spark, tmp_path):
    bad_records = {
        "a,1,3,9": "field_count",
        "lonely": "field_count",
        '"x\ny",12x,4': "bad_value",
        "b,1,": "missing_key",
    }
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(
        "\n".join(["note,price,id", *bad_records, " c ,1e2,5", " c ,1e2,5"])
    )
    result = import_csv_folder(spark, str(tmp_path / "in"), SCHEMA, "id", str(tmp_path))
    rejected = [
        (key, None, None, status)
        for key, status in zip([3, None, 4, None], bad_records.values())
    ]
    assert_same_rows(result, [(5, 100, " c ", "ok")] * 2 + rejected)
    assert spark.read.parquet(str(tmp_path / "records" / "table=accepted")).count() == 2
    quarantined_rows = spark.read.parquet(
        str(tmp_path / "records" / "table=quarantine")
    ).collect()
    assert {row.record: row.status for row in quarantined_rows} == bad_records
    assert {Path(row.file_name).name for row in quarantined_rows} == {"a.csv"}
    counts = dict(rows(spark.read.parquet(str(tmp_path / "status_counts"))))
    assert counts == {"ok": 2, "field_count": 2, "bad_value": 1, "missing_key": 1}


def test_quoted_text_round_trips_with_lf_and_crlf(spark, tmp_path):
    rng, expected = random.Random(0), []
    for name, line_ending, step in (
        ("lf", "\n", 1),
        ("crlf", "\r\n", 1),
        ("reversed", "\r\n", -1),
    ):
        lengths = [*rng.choices(range(1, 200), k=1500), 1_500_000]
        data = [
            (len(expected) + i, 1.5, "".join(rng.choices('ab é,"\n\r\\#', k=n)))
            for i, n in enumerate(lengths)
        ]
        with open(tmp_path / f"{name}.csv", "w", newline="") as file:
            csv.writer(file, lineterminator=line_ending).writerows(
                row[::step] for row in [SCHEMA.names, *data]
            )
        expected += data
    assert_same_rows(
        read_csv(spark, str(tmp_path), schema=SCHEMA, multi_line=True), expected
    )
