"""All pages and archives in these tests, including the corrupt ones, are synthetic."""

import gzip
import hashlib
import json
import zlib
from collections import Counter

import pytest

from tabwright.llm.jobs import page_archive
from tabwright.llm.warc import normalise_warc, read_warc, write_warc
from tabwright.runtime import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, random_text
from tests.support import rows


def record(record_id, block):
    fields = [
        "WARC-Type: resource",
        f"WARC-Record-ID:\r\n <urn:{record_id}>",
        f"content-length: {len(block)}",
    ]
    header = "\r\n".join(["WARC/1.0", *fields, "", ""])
    return header.encode() + block + b"\r\n\r\n"


def members(data):
    gzip_members = []
    while data:
        decompressor = zlib.decompressobj(31)
        gzip_members.append(decompressor.decompress(data))
        data = decompressor.unused_data
    return gzip_members


def test_normalise_writes_each_record_as_indexed_gzip_member(spark, tmp_path):
    blocks = [
        b"",
        bytes(range(256)),
        record(99, b"nested"),
        random_text(0, 300_000).encode(),
    ]
    originals = [record(record_id, block) for record_id, block in enumerate(blocks)]
    warc_bytes = b"".join(originals)
    archives = {
        "whole.warc.gz": (gzip.compress(warc_bytes, 1), 4, False),
        "sub/whole.warc.gz": (
            gzip.compress(warc_bytes[:50]) + gzip.compress(warc_bytes[50:], 1),
            4,
            False,
        ),
        "plain 100%.warc": (warc_bytes, 4, False),
        "empty.warc.gz": (gzip.compress(b""), 0, False),
        "cut.warc.gz": (gzip.compress(warc_bytes, 1)[:-5000], 3, True),
        "cut.warc": (warc_bytes[: len(originals[0]) + 20], 1, True),
        "other.txt": (b"no archive\n", 0, True),
    }
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out put"
    (input_dir / "sub").mkdir(parents=True)
    for name, (data, *_) in archives.items():
        (input_dir / name).write_bytes(data)

    manifest = normalise_warc(spark, str(input_dir), str(output_dir)).collect()
    assert len(manifest) == len(archives)
    for entry in manifest:
        _, count, is_corrupt = archives[entry.source.partition("/in/")[2]]
        assert (entry.records, entry.damage is not None) == (count, is_corrupt)
        data = (output_dir / entry.file).read_bytes()
        index = map(
            json.loads, (output_dir / f"{entry.file}.idx").read_text().splitlines()
        )
        assert members(data) == originals[:count]
        assert [
            gzip.decompress(data[span["offset"] :][: span["length"]]) for span in index
        ] == originals[:count]
    assert (
        rows(
            read_warc(spark, str(output_dir), "record_id = '<urn:1>'").select("payload")
        )
        == [(blocks[1],)] * 4
    )


@pytest.mark.usefixtures("as_if_large")
def test_large_payloads_are_deduplicated(spark, tmp_path):
    large, small = "é" * 500, "x" * 999
    htmls = (
        [large] * 40
        + [small] * 2
        + EDGE_CASE_TEXTS
        + ["\r\n\r\nWARC/1.1\r\n\r\n", random_text(0, 200_000)]
    )
    pages = [
        (i - 3, None if i % 2 else "http://a.test/\r\nWARC-Type: x", html)
        for i, html in enumerate(htmls)
    ]
    create_local_df(
        spark, pages, "page_id long, url string, html string"
    ).write.parquet(str(tmp_path / "pages.parquet"))
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        meta = (
            ("revisit", 36) if html == large and page_id != 36 else ("response", None)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *meta)
        )
    assert sorted(rows(page_archive(spark, str(tmp_path)))) == expected


def test_binary_payloads_duplicate_rows_and_null_ids_round_trip(spark, tmp_path):
    data = [(1, "http://a.test/é", b"\xff\x00\r\n" * 300)] * 2 + [
        (None, "http://b.test/", b"\xff\x00\r\n" * 300)
    ]
    schema = "page_id long, url string, html binary, id int, content int"
    pages_df = create_local_df(spark, [(*row, 0, 0) for row in data], schema)
    write_warc(pages_df.coalesce(1), str(tmp_path / "streams"))
    assert [
        len(members(path.read_bytes()))
        for path in (tmp_path / "streams").glob("part-*")
    ] == [1]
    normalise_warc(spark, str(tmp_path / "streams"), str(tmp_path / "indexed"))
    result = read_warc(spark, str(tmp_path / "indexed")).select(
        "record_type", "url", "payload"
    )
    assert Counter(rows(result)) == Counter(("response", *row[1:]) for row in data)
