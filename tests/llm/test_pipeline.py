"""These tests use generated documents in two synthetic languages."""

import pyarrow.parquet as pq

import corpus_pipeline
from tabwright.runtime import create_local_df
from tests.llm.support import random_text
from tests.support import rows

ALPHABETS = {"aa": "abcdefg", "bb": "tuvwxyz"}
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_preserve_input_columns_that_collide_with_internal_names(spark):
    extra_cols = [
        "id",
        "row",
        "queue",
        "size",
        "score",
        "lang_pred",
        "kept",
        "position",
        "token_ids",
        "decoded",
    ]
    row = (1, random_text(0, 20), "aa", None, None, *extra_cols)
    docs = create_local_df(
        spark, [row], ", ".join([SCHEMA, *map("{} string".format, extra_cols)])
    )
    *filter_stages, (_, tokenize) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        assert stage(spark, docs, "").toArrow().to_pylist() == [
            dict(zip(docs.columns, row))
        ]
    assert tokenize(spark, docs, "").first().n_tokens >= 20
