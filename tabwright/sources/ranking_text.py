"""Read and write the sparse SVMlight ranking format: ``label qid:GROUP index:value ...``, with zeros omitted.

Spark's ``libsvm`` source does not support ``qid``, so both parsing and formatting use string expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    regexp_extract_all,
    substring_index,
    when,
)

from tabwright.functions.expressions import as_column, quoted
from tabwright.functions.numbers import DECIMAL_PATTERN
from tabwright.sources.file_order import number_in_file_order, with_file_position
from tabwright.sources.storage import write_atomically


def write_svmlight(
    df: DataFrame,
    path: str,
    label: str,
    qid: str,
    features: Sequence[str],
    order_by: str,
) -> None:
    """Atomically write a folder of SVMlight files sorted by ``qid`` and then ``order_by``.

    The format requires each query group to be contiguous, so a group is never split across files.
    """
    values = [f"CAST({quoted(name)} AS DOUBLE)" for name in features]
    entries = [
        expr(f"IF({value} != 0, concat('{index}:', {value}), NULL)")
        for index, value in enumerate(values)
    ]
    line = concat_ws(
        " ", as_column(label), concat(lit("qid:"), as_column(qid)), *entries
    )
    sorted_df = df.repartitionByRange(as_column(qid)).sortWithinPartitions(
        as_column(qid), as_column(order_by)
    )
    write_atomically(
        df.sparkSession,
        path,
        sorted_df.select(line.alias("line")).write.option("maxRecordsPerFile", 0).text,
    )


def parse_ranking_lines(
    lines: DataFrame, n_features: int, signed_qid: bool = False
) -> DataFrame:
    """Parse the ``line`` column and add ``status, label, qid, indices, entries``.

    Comments are stripped and lines without tokens dropped. A line is 'ok' if its numbers are finite and its indices
    strictly increase within ``0..n_features - 1``; otherwise it is 'malformed' and the parsed columns are null.
    """
    qid_pattern = "-?[0-9]++" if signed_qid else "[0-9]++"
    line_pattern = (
        rf"\A{DECIMAL_PATTERN} qid:{qid_pattern}(?: [0-9]++:{DECIMAL_PATTERN})*+\z"
    )
    pairs = "slice(_items, 3, size(_items))"
    fields = {
        "label": "try_cast(get(_items, 0) AS DOUBLE)",
        "qid": "try_cast(substring_index(get(_items, 1), ':', -1) AS BIGINT)",
        "indices": f"transform({pairs}, pair -> try_cast(substring_index(pair, ':', 1) AS INT))",
        "entries": f"transform({pairs}, pair -> try_cast(substring_index(pair, ':', -1) AS DOUBLE))",
    }
    is_valid = array_join("_items", " ").rlike(line_pattern) & expr(f"""qid IS NOT NULL
            AND forall(array_append(entries, label), number -> abs(number) < double('inf'))
            AND forall(indices, index -> index < {n_features})
            AND indices = sort_array(array_distinct(indices))""")
    return (
        lines.filter(col("line").rlike(r"\A[ \t]*+[^#]"))
        .withColumn(
            "_items",
            regexp_extract_all(substring_index("line", "#", 1), lit(r"[^ \t]+"), 0),
        )
        .withColumns({name: expr(sql) for name, sql in fields.items()})
        .withColumn("status", when(is_valid, "ok").otherwise("malformed"))
        .selectExpr(
            *map(quoted, lines.columns),
            "status",
            *[f"IF(status = 'ok', {f}, NULL) AS {f}" for f in fields],
        )
    )


def dense_features(n_features: int) -> Column:
    """Convert the parsed ``indices`` and ``entries`` to a dense array, with 0 for missing indices."""
    lookup = (
        "coalesce(get(entries, CAST(array_position(indices, index) - 1 AS INT)), 0)"
    )
    return expr(
        f"IF(indices IS NULL, NULL, transform(sequence(0, {n_features - 1}), index -> {lookup}))"
    )


def read_svmlight(spark: SparkSession, path: str, n_features: int) -> DataFrame:
    """Read SVMlight files, adding a 1-based ``line_no`` within each query group, in file order."""
    lines = with_file_position(spark.read.text(path)).withColumnRenamed("value", "line")
    return number_in_file_order(
        parse_ranking_lines(lines, n_features, signed_qid=True), "line_no", by="qid"
    )
