"""Test WARC round trips and the sort order of the capture index, using synthetic pages."""

import base64
import gzip
import hashlib
import io
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import read_sample_rows, table, with_conflicting_columns
from tradetape.llm import queries
from tradetape.llm.capture_index import (
    SORT_KEY,
    build_index,
    get_capture_history,
    merge_runs,
    resolve_revisits,
)
from tradetape.llm.warc import read_payloads, write_archives
from tradetape.llm.warc_records import WarcRecord, read_records, url_key

PAGES_SCHEMA = "page_id long, url string, html string, fetched_at timestamp"
CRAWLED_AT = datetime(2024, 1, 31)
RESULT_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]


def reference_captures(pages: list[tuple]) -> list[tuple]:
    payloads = [(page[0], (page[2] or "").encode()) for page in pages]
    captures = []
    for page_id, payload in payloads:
        ids = [
            other_id
            for other_id, other_payload in payloads
            if other_payload == payload and other_id is not None
        ]
        canonical_id = max(ids, default=None)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_fields = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        captures.append((page_id, len(payload), digest, *record_fields))
    return sorted(captures, key=str)


@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=12))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(merge_runs(runs)) == sorted(value for run in runs for value in run)


def test_url_keys():
    raw_url = "HTTPS://me@www.Shop.example.org:443/A?b=2&a=1#x"
    assert url_key(raw_url) == "org,example,shop)/a?a=1&b=2"
    assert url_key("http://example.org:8080") == "org,example:8080)/"
    assert url_key("about:blank") == "about:blank"


def test_record_is_standard_gzip_and_corruption_is_detected():
    member = WarcRecord({"WARC-Type": "resource"}, b"block").compressed()
    uncompressed = (
        b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 5\r\n\r\nblock\r\n\r\n"
    )
    assert gzip.decompress(member * 2) == uncompressed * 2
    # These records are corrupted on purpose.
    for corrupted in (
        member + member[:-1],
        gzip.compress(uncompressed.replace(b": 5", b": 4")),
    ):
        with pytest.raises(ValueError, match="at byte"):
            list(read_records(io.BytesIO(corrupted)))


@pytest.mark.parametrize("is_large", [False, True])
def test_edge_case_pages_round_trip_in_order_across_multiple_runs(
    spark, tmp_path, request, is_large
):
    if is_large:
        request.getfixturevalue("nothing_is_small")
    rng = random.Random(0)
    start = datetime(2023, 10, 1, 2, 10, tzinfo=UTC)
    urls = ["http://hot.example/"] * 4 + [
        None,
        "",
        "x://a/\r\nWARC-Type: no",
        "x://é/🐋",
        "x://é/Ｗ",
    ]
    bodies = [None, "", "same", "same", "é\r\n\r\nWARC/1.1\r\n\x00"]
    pages = [
        (
            n,
            rng.choice(urls),
            rng.choice([*bodies, str(n)]),
            start + timedelta(days=n % 7),
        )
        for n in range(120)
    ]
    pages += [(None, None, "same", None), (None, None, "alone", None), *pages[-3:]]
    pages.append((-1, "x://long", rng.randbytes(300_000).hex(), None))
    pages_df = with_conflicting_columns(table(spark, pages, PAGES_SCHEMA))
    output_uri = f"file://{tmp_path}"
    archives_df = write_archives(
        pages_df, output_uri, CRAWLED_AT, "fetched_at", archive_bytes=5_000
    )
    index_df = build_index(
        archives_df.union(archives_df), f"{tmp_path}/index", run_captures=5
    )

    files = sorted(Path(tmp_path, "index").glob("*.parquet"))
    index_rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    keys = [[row[column] for column in SORT_KEY] for row in index_rows]
    assert len(keys) == len(pages) and keys == sorted(keys)

    captures_df = resolve_revisits(index_df)
    assert sorted(
        map(tuple, captures_df.select(RESULT_COLUMNS).collect()), key=str
    ) == reference_captures(pages)
    payloads = [
        (row.page_id, row.payload.decode())
        for row in read_payloads(captures_df).collect()
    ]
    expected_payloads = [(page[0], page[2] or "") for page in pages]
    assert sorted(payloads, key=str) == sorted(expected_payloads, key=str)
    history = get_capture_history(index_df, "https://WWW.hot.example").collect()
    fetch_times = sorted(page[3] for page in pages if page[1] == urls[0])
    assert [datetime.fromisoformat(row.timestamp) for row in history] == fetch_times


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = table(
        spark, [(n, "x://a", "abc"[: 2 + n // 2], None) for n in range(4)], PAGES_SCHEMA
    )
    archives_df = write_archives(
        pages_df, str(tmp_path), CRAWLED_AT, min_revisit_bytes=3
    )
    revisits_df = build_index(archives_df, f"{tmp_path}/index").filter(
        "record_type = 'revisit'"
    )
    (orphan,) = read_payloads(resolve_revisits(revisits_df)).collect()
    assert (orphan.page_id, orphan.payload) == (2, None)


def test_empty_input(spark, tmp_path):
    archives_df = write_archives(
        table(spark, [], PAGES_SCHEMA), str(tmp_path), CRAWLED_AT
    )
    assert (
        resolve_revisits(build_index(archives_df, f"{tmp_path}/index")).collect() == []
    )


def test_on_sample_data(spark, small_dir):
    pages = [
        (row["page_id"], row["url"], row["html"])
        for row in read_sample_rows(small_dir, "pages")
    ]
    captures = (
        queries.archived_captures(spark, small_dir).select(RESULT_COLUMNS).collect()
    )
    assert sorted(map(tuple, captures), key=str) == reference_captures(pages)
