"""Convert raw documents to training tokens: language filtering, near-deduplication, source mixing and BPE.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns, including extra columns of any name. Texts are never truncated, and empty input
produces empty output.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, size

from tabwright.llm.bpe import Vocabulary, encode_texts
from tabwright.llm.jobs import SOURCE_WEIGHTS, load_corpus_table
from tabwright.llm.language import filter_by_language_score, fit_language_model
from tabwright.llm.mixing import plan_mix
from tabwright.llm.near_duplicates import drop_near_duplicates
from tabwright.session import build_session
from tabwright.sources.storage import OutputFolder


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose detected language is one of the corpus's language labels.

    Texts that are null, contain no letters or have no detectable language are dropped, so an unlabelled corpus
    yields no rows. A document's own label, even if null or wrong, is neither filtered on nor modified. Duplicate
    rows are all kept or all dropped.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Texts with no words form one cluster. Duplicate rows are kept once, but rows with a null id are all kept.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the corpus to the same word count, with source weights cycling through 5, 2, 1.

    A document is sampled up to three times, and never if it has no words. Null is treated as a separate source,
    and duplicate rows are sampled together.
    """
    return plan_mix(docs, SOURCE_WEIGHTS).in_order(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as ``token_ids`` and verify that decoding restores the text.

    Null or empty text produces no tokens. Duplicate rows are encoded separately.
    """
    encoded_df = encode_texts(docs, Vocabulary.load(), verify=True)
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
    )


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe_tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, writing each result to Parquet for the next stage to read.

    Pass the ``out_dir`` of an interrupted run to resume after the last completed stage.
    """
    output_folder = OutputFolder(spark, out_dir, "corpus_pipeline")
    docs = load_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = output_folder.table(name, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line or under ``spark-submit``."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--out",
        required=True,
        help="folder for the stages' results; give it again to resume",
    )
    parser.add_argument(
        "--master", help="Spark master, such as local[8]; leave out under spark-submit"
    )
    args = parser.parse_args()
    tokens_df = run(build_session(args.master), args.data, args.out)
    tokens_df.agg(
        count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()


if __name__ == "__main__":
    main()
