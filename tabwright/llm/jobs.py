"""Predefined jobs that apply the corpus operators to full tables. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    regexp_extract,
    sha1,
    sha2,
    size,
    substring_index,
    when,
    xxhash64,
)

from tabwright.llm.bpe import Vocabulary, decode_tokens, encode_texts
from tabwright.llm.grid_join import embedding_classes
from tabwright.llm.language import identify_language, fit_language_model
from tabwright.llm.mixing import plan_mix
from tabwright.llm.near_duplicates import near_duplicate_classes
from tabwright.llm.sharding import assign_shards
from tabwright.llm.url_filter import (
    ALLOW,
    BLOCK,
    SiteRule,
    classify_urls,
    mine_url_rules,
    url_path,
)
from tabwright.llm.warc import normalise_warc, extract_page_id, read_warc, write_warc
from tabwright.sources.storage import OutputFolder, Workspace
from tabwright.sources.tables import table_path

COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "embeddings": ("vec_id", "embedding", "label"),
    "pages": ("page_id", "url", "html"),
    "labels": ("doc_id", "quality", "toxic"),
    "conversations": ("conv_id", "turn", "role", "text"),
}

SITE_RULES = (
    SiteRule(ALLOW, "com", "/"),
    SiteRule(BLOCK, "example.com", "/en/"),
    SiteRule(ALLOW, "www.example.com", "/en/"),
    SiteRule(BLOCK, "net", "/es/"),
    SiteRule(BLOCK, "net", "/fr/"),
)
SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 40
# Storage overhead per document, excluding its text.
RECORD_OVERHEAD_BYTES = 16


def load_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table and select the columns listed for it in ``COLUMNS``."""
    return spark.read.parquet(table_path(data_dir, table_name)).select(
        *COLUMNS[table_name]
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings within each label that are linked by a cosine similarity of at least 0.98."""
    return embedding_classes(
        load_corpus_table(spark, data_dir, "embeddings"), within="label"
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a similarity of at least 0.8."""
    return near_duplicate_classes(load_corpus_table(spark, data_dir, "documents"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and the SHA-256 digests of its token ids and decoded bytes."""
    vocabulary = Vocabulary.load()
    encoded = encode_texts(
        load_corpus_table(spark, data_dir, "documents").select("doc_id", "text"),
        vocabulary,
    )
    return decode_tokens(encoded, vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using the site rules, falling back to rules mined from the document labels.

    Pages are joined to labels using the last number in the URL path as ``doc_id``. A page is a training example
    for blocking if its document is labelled toxic or low quality, and for allowing if it is labelled neither.
    """
    pages = load_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    doc_id = regexp_extract(url_path("url"), r"(?<!\d)(\d++)\D*+$", 1).try_cast("long")
    should_block = (col("toxic") == 1) | (col("quality") == 0)
    labelled = pages.withColumn("doc_id", doc_id).join(
        load_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    rules = mine_url_rules(
        labelled.withColumn(
            "verdict", when(should_block, BLOCK).when(~should_block, ALLOW)
        )
    )
    return classify_urls(pages, rules, SITE_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "mined_rule"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a third of the documents held out from training."""
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    docs = load_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix with source weights cycling through 5, 2, 1."""
    return plan_mix(
        load_corpus_table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    ).usage()


def _write_indexed_archives(pages: DataFrame, folder: str) -> None:
    with Workspace(pages.sparkSession) as workspace:
        staging_path = workspace.new_path()
        write_warc(pages, staging_path)
        normalise_warc(pages.sparkSession, staging_path, folder)


def page_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages to indexed WARC files with deduplicated payloads, and return a manifest of the records."""
    pages = load_corpus_table(spark, data_dir, "pages")
    folder = OutputFolder(spark, out_dir, "page_archive").once(
        "archives", partial(_write_indexed_archives, pages)
    )
    is_revisit = col("record_type") == "revisit"
    stated_bytes = col("http_headers")["content-length"]
    stated_digest = substring_index("stated_digest", ":", -1)
    return read_warc(spark, folder).select(
        extract_page_id("record_id").cast("long").alias("page_id"),
        when(is_revisit, stated_bytes.cast("long"))
        .otherwise(length("payload"))
        .alias("payload_bytes"),
        when(is_revisit, stated_digest)
        .otherwise(sha1("payload"))
        .alias("payload_digest"),
        "record_type",
        extract_page_id("refers_to").cast("long").alias("refers_to"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the documents to 40 shards of nearly equal byte size, keeping identical texts in the same shard.

    ``law`` names the balancing metric. Changing the shard count requires a full repack, so ``grown_shard`` is null.
    """
    text = coalesce("text", lit("")).cast("binary")
    docs = load_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("bytes").alias("law"),
        xxhash64(text).alias("content"),
    )
    sharded = assign_shards(docs, "content", "size", shards=SHARDS).drop("content")
    return sharded.withColumn("grown_shard", lit(None).cast("int"))


JOBS = (
    embedding_duplicates,
    document_duplicates,
    token_round_trip,
    url_verdicts,
    document_languages,
    source_mix,
    page_archive,
    document_shards,
)
