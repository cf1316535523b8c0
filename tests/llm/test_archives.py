"""All pages, records and corrupt archives in these tests are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import zipfile

import pandas as pd
import pyarrow as pa
import pytest

from milepost.llm.archive_reader import (
    find_packages,
    locate_records,
    read_packages,
    read_records,
)
from milepost.llm.archive_writer import write_packages, read_package_manifest
from milepost.llm.queries import archive_round_trip
from milepost.llm.warc_records import format_record, format_index_line
from milepost.llm.zip_directory import CorruptArchiveError, members
from tests.llm.corpus import table, with_conflicting_columns


def make_pages(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, "page_id bigint, url string, html string")
    )


def expected_report(rows: list[tuple]) -> list[tuple]:
    report = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        first_id = min(
            (key for key, _, content in rows if content == html and key is not None),
            default=None,
        )
        is_revisit = len(payload) >= 100 and page_id not in (None, first_id)
        record_info = ("revisit", first_id) if is_revisit else ("response", None)
        report.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *record_info)
        )
    return sorted(report, key=str)


def make_zip(
    contents: dict[str, bytes],
    compression: int = zipfile.ZIP_STORED,
    comment: bytes = b"",
) -> bytes:
    with zipfile.ZipFile(buffer := io.BytesIO(), "w", compression) as package:
        package.comment = comment
        for name, content in contents.items():
            package.writestr(name, content)
    return buffer.getvalue()


def make_warc_resource(text: str) -> bytes:
    return format_record({"WARC-Type": "resource"}, text.encode())


@pytest.mark.parametrize(
    "limit", [zipfile.ZIP64_LIMIT, 3], ids=["plain", "every size and offset in ZIP64"]
)
def test_locates_members_from_central_directory(monkeypatch, limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    contents = {"a": b"first", "é/b": b"PK\5\6 inside", "empty": b""}
    data = make_zip(contents, comment=b"PK\5\6" + bytes(18))
    assert (b"PK\6\6" in data) == (limit == 3)
    assert {
        member.name: data[member.start :][: member.size]
        for member in members(pa.BufferReader(data))
    } == contents


def test_reads_member_count_that_requires_zip64():
    data = make_zip(dict.fromkeys(map(str, range(66_000)), b""))
    assert sum(1 for _ in members(pa.BufferReader(data))) == 66_000


def test_truncated_zip_raises_corrupt_archive_error():
    data = make_zip({"a": b"first", "b": b"second"})
    for num_bytes in range(1, len(data)):
        for truncated in (data[:-num_bytes], data[num_bytes:]):
            with pytest.raises(CorruptArchiveError):
                list(members(pa.BufferReader(truncated)))


def test_sample_pages_round_trip(spark, data_dir):
    rows = list(
        pd.read_parquet(data_dir / "sf0.01" / "pages.parquet").itertuples(index=False)
    )
    assert sorted(
        map(tuple, archive_round_trip(spark, str(data_dir / "sf0.01")).collect()),
        key=str,
    ) == expected_report(rows)


def test_edge_case_and_duplicate_pages_round_trip(spark, as_if_large, tmp_path):
    large = "é" * 50
    small = "x" * 99
    warc_like = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    rows = [
        *(
            (page_id, "http://example.org/copy", large)
            for page_id in range(300, 100, -1)
        ),
        *[
            (101, None, large),
            (None, "", large),
            (300, None, large),
            (1, "no scheme", small),
            (2, None, small),
        ],
        *[
            (3, "http://a/\r\nWARC-Type: revisit", warc_like),
            (4, None, None),
            (5, None, ""),
            (-6, "x", "long " * 2_000_000),
        ],
    ]
    make_pages(spark, rows).repartition(3).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert sorted(
        map(tuple, archive_round_trip(spark, str(tmp_path)).collect()), key=str
    ) == expected_report(rows)


def test_packages_are_valid_wacz_and_support_random_access(spark, tmp_path):
    folder = tmp_path / "with space"
    rows = [
        (page_id, f"http://example.org/{page_id}", f"<p>{page_id}</p>")
        for page_id in range(40)
    ]
    packages_df = write_packages(
        make_pages(spark, rows).coalesce(1), str(folder), package_bytes=3000
    )
    assert (
        packages_df.count() > 3
        and packages_df.groupBy().sum("records").first()[0] == 40
    )
    for path in folder.glob("*.wacz"):
        with zipfile.ZipFile(path) as package:
            assert package.testzip() is None and gzip.decompress(
                package.read("archive/data.warc.gz")
            ).startswith(b"WARC/1.1")
            for entry in json.loads(package.read("datapackage.json"))["resources"]:
                assert (
                    entry["hash"]
                    == "sha256:"
                    + hashlib.sha256(package.read(entry["path"])).hexdigest()
                )

    locations_df = locate_records(find_packages(spark, str(folder))).where(
        "url = 'http://example.org/17'"
    )
    assert read_records(locations_df).select("http_status", "payload").collect() == [
        (200, b"<p>17</p>")
    ]

    (folder / "left-by-a-lost-task.wacz").write_bytes(b"PK\3\4 cut off")
    assert read_packages(read_package_manifest(spark, str(folder))).count() == 40


def test_scans_unindexed_and_zip_compressed_archives(spark, tmp_path):
    header = b"HTTP/1.1 404 Not Found\r\nTransfer-Encoding: chunked\r\n\r\n"
    chunked = format_record(
        {"Content-Type": "application/http"},
        header + b"2\r\nch\r\n5;x=y\r\nunked\r\n0\r\n\r\n",
    )
    (tmp_path / "a.zip").write_bytes(
        make_zip(
            {"x.warc.gz": make_warc_resource("one") + chunked, "notes.txt": b"ignored"}
        )
    )
    (tmp_path / "b.wacz").write_bytes(
        make_zip(
            {"y.warc": gzip.decompress(make_warc_resource("two"))}, zipfile.ZIP_DEFLATED
        )
    )
    packages_df = find_packages(spark, str(tmp_path))
    records_df = read_packages(
        packages_df.union(packages_df).union(table(spark, [(None,)], "package string"))
    )
    assert sorted((row.payload, row.http_status) for row in records_df.collect()) == [
        (b"chunked", 404),
        (b"one", None),
        (b"two", None),
    ]


def test_corruption_raises_in_strict_mode_and_yields_error_rows_otherwise(
    spark, tmp_path
):
    records = [
        make_warc_resource("one"),
        make_warc_resource("two")[:-9] + bytes(9),
        make_warc_resource("six"),
    ]
    offsets = [sum(map(len, records[:i])) for i in range(3)]
    lines = [
        format_index_line(
            "urn:x",
            "2020",
            {"filename": "a.warc.gz", "offset": offset, "length": len(record)},
        )
        for offset, record in zip(offsets, records)
    ]
    index = gzip.compress("".join(lines).encode())
    (tmp_path / "a.wacz").write_bytes(
        make_zip(
            {"archive/a.warc.gz": b"".join(records), "indexes/index.cdx.gz": index}
        )
    )
    (tmp_path / "b.wacz").write_bytes(b"not a package")
    rows = read_packages(find_packages(spark, str(tmp_path)), strict=False).collect()
    assert (
        sorted(row.payload for row in rows if not row.error) == [b"one", b"six"]
        and len(rows) == 4
    )
    with pytest.raises(Exception, match="b.wacz is damaged"):
        read_packages(find_packages(spark, str(tmp_path))).collect()


def test_empty_input_produces_no_packages(spark, tmp_path):
    assert (
        read_packages(write_packages(make_pages(spark, []), str(tmp_path))).collect()
        == []
    )
