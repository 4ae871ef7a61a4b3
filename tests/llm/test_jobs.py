import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tabwright.llm.jobs import COLUMNS, JOBS, embedding_duplicates, page_archive
from tabwright.plans import load_reference_sql
from tabwright.sources.tables import table_path
from tests.support import assert_same_rows, rows


@pytest.mark.parametrize("job", [embedding_duplicates, page_archive])
def test_job_matches_reference_sql(spark, medium_dir, job):
    connection = duckdb.connect()
    for name in COLUMNS:
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{table_path(medium_dir, name)}'"
        )
    assert_same_rows(
        job(spark, medium_dir), connection.execute(load_reference_sql(job)).fetchall()
    )


@pytest.mark.parametrize("job", [*JOBS, corpus_pipeline.run])
def test_empty_tables_produce_no_rows(spark, small_dir, tmp_path, job):
    for name in COLUMNS:
        pq.write_table(
            pq.read_schema(table_path(small_dir, name)).empty_table(),
            table_path(str(tmp_path), name),
        )
    assert rows(job(spark, str(tmp_path))) == []
