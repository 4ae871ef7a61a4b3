"""Write WARC archives, normalise whole-file gzip archives, and read records by index.

A WARC compressed as a single gzip stream is not splittable, so one task must read it sequentially. Normalising
decompresses it once, rewrites each record as a separate gzip member, and writes a sidecar offset index. This
allows random access to records and lets any number of tasks read the same file in parallel.

Tasks access archives through ``pyarrow.fs``, so paths must be on storage that both PyArrow and Spark can open.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    sha1,
    sha2,
    url_decode,
    url_encode,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tabwright.functions.expressions import as_column
from tabwright.llm.batches import BATCH_BYTES, group_sorted_batches
from tabwright.llm.warc_files import (
    INDEX_SUFFIX,
    RECORD_END,
    resolve_filesystem,
    parse_fields,
    read_member,
    rewrite_as_members,
)
from tabwright.operators.joins import left_join
from tabwright.runtime import shuffle_partitions
from tabwright.sources.storage import Workspace, write_atomically, qualify_path

RECORD_ID_PREFIX = "<urn:tabwright:page:"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MANIFEST = "manifest"
# Approximate compressed size of each byte range assigned to a read task.
_READ_BYTES = 8 << 20

_TEXT, _NUMBER = pa.string(), pa.int64()
_MANIFEST_SCHEMA = pa.schema(
    {"source": _TEXT, "file": _TEXT, "records": _NUMBER, "damage": _TEXT}
)
_LOCATION_FIELDS = {"file": _TEXT, "offset": _NUMBER, "length": _NUMBER}
_INDEX_SCHEMA = pa.schema(
    _LOCATION_FIELDS | {"record_id": _TEXT, "record_type": _TEXT, "url": _TEXT}
)
_HEADER_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
    "stated_digest": "warc-payload-digest",
}
_RECORD_SCHEMA = pa.schema(
    _LOCATION_FIELDS
    | dict.fromkeys(_HEADER_FIELDS, _TEXT)
    | {"http_headers": pa.map_(_TEXT, _TEXT), "payload": pa.binary()}
)


def _encode_header(start_line: str, fields: dict[str, Column | str]) -> Column:
    """Encode a header as bytes, omitting null fields."""
    lines = [
        concat(lit(f"{name}: "), lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return concat_ws("\r\n", lit(start_line), *lines, lit("\r\n")).cast("binary")


def _record_id(page_id: Column) -> Column:
    return concat(lit(RECORD_ID_PREFIX), url_encode(page_id.cast("string")), lit(">"))


def extract_page_id(record_id_col: str) -> Column:
    """Extract the page ID string from record IDs generated by ``write_warc``. Other IDs yield null."""
    encoded_id = regexp_extract(
        as_column(record_id_col), f"^{re.escape(RECORD_ID_PREFIX)}(.+)>$", 1
    )
    return url_decode(nullif(encoded_id, lit("")))


def _record(date: str, content_type: str) -> Column:
    """Serialise an ``(id, url, payload, content, original)`` row as a WARC record, without the terminator."""
    is_revisit = coalesce(col("id") != col("original"), lit(False))
    header = _encode_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": content_type, "Content-Length": length("payload")},
    )
    block = when(is_revisit, header).otherwise(concat(header, "payload"))
    escaped_url = regexp_replace(regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": coalesce(
            _record_id(col("id")), concat(lit("<urn:sha256:"), "content", lit(">"))
        ),
        "WARC-Date": date,
        "WARC-Target-URI": coalesce(escaped_url, lit("about:blank")),
        "WARC-Payload-Digest": concat(lit("sha1:"), sha1("payload")),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id(col("original"))),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": length(block),
    }
    return concat(_encode_header("WARC/1.1", fields), block)


def write_warc(
    pages_df: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    min_revisit_bytes: int = 1000,
    date: str = "1970-01-01T00:00:00Z",
    content_type: str = "text/html; charset=utf-8",
) -> None:
    """Write one WARC record per row to a new folder, with one whole-file gzip stream per task.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest ID becomes a ``response``
    and the rest become ``revisit`` records that reference it. Payloads may be strings (written as UTF-8) or binary.

    Null payloads are written as empty, and long payloads are not truncated. Null URLs become ``about:blank``, and
    line breaks in URLs are percent-encoded. A row with a null ID is always a response, identified by its content
    hash. Duplicate rows produce duplicate records. Other columns are ignored. Empty input produces an empty archive.
    """
    payload = coalesce(as_column(payload_col).cast("binary"), lit(b""))
    df = pages_df.select(
        as_column(id_col).alias("id"),
        as_column(url_col).alias("url"),
        payload.alias("payload"),
    )
    df = df.withColumn("content", sha2("payload", 256))
    by_content = df.where(length("payload") >= min_revisit_bytes).groupBy("content")
    duplicates_df = by_content.agg(
        F.max("id").alias("original"), F.min("id").alias("first")
    ).where("first < original")
    with Workspace(pages_df.sparkSession) as workspace:
        joined_df = left_join(
            df, workspace.store(duplicates_df.drop("first")), "content", row_key="id"
        )
        writer = joined_df.select(_record(date, content_type).cast("string")).write
        options = {
            "compression": "gzip",
            "lineSep": RECORD_END,
            "zlib.compress.level": "BEST_SPEED",
        }
        write_atomically(pages_df.sparkSession, folder, writer.options(**options).text)


def _normalise_files(
    folder: str, level: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for source in batch["path"].to_pylist():
            stem = re.sub(
                r"[^\w-]",
                "-",
                posixpath.basename(source).partition(".")[0],
                flags=re.ASCII,
            )
            file_name = f"{stem}-{xxhash.xxh3_64_hexdigest(source)}.warc.gz"
            n_records, error = rewrite_as_members(
                source, posixpath.join(folder, file_name), level
            )
            yield pa.record_batch(
                [[source], [file_name], [n_records], [error]], _MANIFEST_SCHEMA
            )


def normalise_warc(
    spark: SparkSession, source: str, folder: str, level: int = 3
) -> DataFrame:
    """Rewrite the archives at ``source`` (a file, folder or glob) to a new folder and index them.

    Input may be single-stream gzip, multi-member gzip or uncompressed. One task streams each archive, holding one
    record in memory at a time and preserving its bytes. If an archive is corrupt, the complete records before the
    corruption are kept. Each index is a JSON Lines file named after its archive.

    Writes and returns a manifest: ``source``, ``file``, ``records`` and ``damage`` (null for intact archives).
    """
    paths_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(source)
        .select("path")
    )

    def write(staging: str) -> None:
        func = partial(_normalise_files, qualify_path(spark, staging), level)
        paths_df.mapInArrow(func, from_arrow_schema(_MANIFEST_SCHEMA)).write.parquet(
            posixpath.join(staging, _MANIFEST)
        )

    write_atomically(spark, folder, write)
    return spark.read.parquet(posixpath.join(folder, _MANIFEST))


def read_warc_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``file``, ``offset``, ``length``, ``record_id``, ``record_type`` and ``url`` for each normalised record."""
    reader = spark.read.schema(from_arrow_schema(_INDEX_SCHEMA))
    return reader.json(folder, mode="FAILFAST", pathGlobFilter=f"*{INDEX_SUFFIX}")


def _parse_member(member: bytes) -> dict:
    record = read_member(member)
    row = {column: record.fields.get(field) for column, field in _HEADER_FIELDS.items()}
    if not record.fields.get("content-type", "").startswith("application/http"):
        return row | {"payload": record.block}
    http_header, *payload = re.split(rb"\r?\n\r?\n", record.block, maxsplit=1)
    return row | {
        "http_headers": parse_fields(http_header),
        "payload": b"".join(payload),
    }


def _fetch_records(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = resolve_filesystem(folder)
    rows, buffered_bytes = [], 0
    for (file_name,), file_batches in group_sorted_batches(batches, "file"):
        with file_system.open_input_file(posixpath.join(root, file_name)) as archive:
            for location in (
                location for batch in file_batches for location in batch.to_pylist()
            ):
                rows.append(
                    location
                    | _parse_member(
                        archive.read_at(location["length"], location["offset"])
                    )
                )
                buffered_bytes += len(rows[-1]["payload"]) + location["length"]
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def read_warc(
    spark: SparkSession, folder: str, where: Column | str = "true"
) -> DataFrame:
    """Read records from a normalised folder, applying ``where`` to the index so only matching byte ranges are read.

    Returns the index columns plus ``date``, ``refers_to``, ``stated_digest``, ``http_headers`` and ``payload``
    (the body for HTTP messages, otherwise the whole content block). Missing fields are null.
    """
    locations_df = read_warc_index(spark, folder).where(where).select(*_LOCATION_FIELDS)
    partitioned_df = locations_df.repartition(
        shuffle_partitions(spark), "file", expr(f"offset DIV {_READ_BYTES}")
    )
    func = partial(_fetch_records, qualify_path(spark, folder))
    return partitioned_df.sortWithinPartitions("file", "offset").mapInArrow(
        func, from_arrow_schema(_RECORD_SCHEMA)
    )
