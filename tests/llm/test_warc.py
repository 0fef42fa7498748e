import gzip

import pytest

from tests.comparison import assert_matches_sql
from tests.llm.corpora import random_text, table, with_conflicting_columns
from tillsight.definitions import read_sql_definition
from tillsight.llm.warc import query_archived_pages, write_pages
from tillsight.llm.warc_reader import CorruptArchiveError, read_archives
from tillsight.llm.warc_records import WarcRecord

PAGES_SCHEMA = "page_id long, url string, html string"


def resource(payload: bytes, gzip_level: int | None = None) -> bytes:
    return WarcRecord({"WARC-Type": "resource"}, payload).to_bytes(gzip_level)


def payloads_by_file(records_df):
    payloads = {}
    for row in sorted(records_df.collect(), key=lambda row: row.offset):
        payloads.setdefault(row.file.rpartition("/")[2], []).append(bytes(row.payload))
    return payloads


def test_round_trip_matches_sql_definition(spark, tmp_path):
    # Synthetic pages and URLs, including edge cases for the writer and reader.
    rows = [
        *(
            (page_id, f"https://example.org/{page_id}", random_text(page_id % 5, 40))
            for page_id in range(10, 50)
        ),
        *(
            (60, None, "é" * 50),
            (61, "", "é" * 50),
            (62, "a", "x" * 99),
            (63, "a", "x" * 99),
        ),
        *(
            (70, "a", None),
            (71, "a", ""),
            (72, "a\r\nWARC-Type: revisit\r\n\r\n", "\r\n\r\n"),
        ),
        *(
            (80, "a", random_text(80, 40)),
            (80, "a", random_text(80, 40)),
            (None, "a", random_text(80, 40)),
            (None, "a", "no id"),
        ),
        *(
            (90, "a", resource(b"inner").decode() * 3),
            (91, "a", random_text(91, 200_000)),
        ),
    ]
    with_conflicting_columns(table(spark, PAGES_SCHEMA, rows)).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert_matches_sql(
        query_archived_pages(spark, str(tmp_path)),
        read_sql_definition("archived_pages"),
        str(tmp_path),
    )


def test_ignores_records_embedded_in_payloads_regardless_of_split_boundaries(
    spark, tmp_path
):
    # Use synthetic records as payloads. One omits its trailing blank line, so the next real record appears to follow it.
    embedded_records = [
        resource(b"decoy") * 12,
        resource(b"joins the true chain")[:-4],
        resource(b"packed", 6) * 9,
    ]
    payloads = [
        b"first",
        *embedded_records,
        b"",
        b"WARC/1.1\r\nContent-Length: 999999\r\n\r\n",
        b"y" * 900,
        *embedded_records,
        b"last",
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(map(resource, payloads)))
    (tmp_path / "stored.warc.gz").write_bytes(
        b"".join(resource(payload, 0) for payload in payloads)
    )
    (tmp_path / "empty.warc").touch()
    records_df = read_archives(spark, str(tmp_path), split_bytes=450)
    assert payloads_by_file(records_df) == {
        "plain.warc": payloads,
        "stored.warc.gz": payloads,
    }


def test_corrupt_archive_raises_unless_allow_damage_is_set(spark, tmp_path):
    # Both files are deliberately corrupted.
    (tmp_path / "cut.warc.gz").write_bytes(
        resource(b"whole", 6) + resource(b"cut off", 6)[:-9]
    )
    (tmp_path / "gap.warc").write_bytes(
        resource(b"whole") + b"junk" + resource(b"unreachable")
    )
    with pytest.raises(
        CorruptArchiveError,
        match=f"cut.warc.gz: no whole record at byte {len(resource(b'whole', 6))}",
    ):
        read_archives(spark, str(tmp_path))
    records_df = read_archives(spark, str(tmp_path), allow_damage=True)
    assert payloads_by_file(records_df) == {
        "cut.warc.gz": [b"whole"],
        "gap.warc": [b"whole"],
    }


def test_writes_standard_gzip_archives_with_deduplicated_payloads(spark, tmp_path):
    output_dir = tmp_path / "new folder"
    html = random_text(1, 50)
    pages_df = table(
        spark,
        PAGES_SCHEMA,
        [(1, "https://example.org/a b", html), (2, "https://example.org/c", html)],
    )
    assert (
        sum(row.records for row in write_pages(pages_df, str(output_dir)).collect())
        == 2
    )
    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in output_dir.glob("*.warc.gz")
    ).decode()
    assert [
        content.count(substring)
        for substring in ("WARC/1.1\r\n", html, "WARC-Type: revisit", "/a%20b")
    ] == [2, 1, 1, 1]
    with pytest.raises(FileExistsError):
        write_pages(pages_df, str(output_dir))
