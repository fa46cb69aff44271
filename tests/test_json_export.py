"""Tests for strict JSON Lines parsing. All lines are synthetic; most are deliberately corrupt."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tradetape.functions.times import to_utc_ntz
from tradetape.schemas import MESSAGE_LINES_SCHEMA
from tradetape.sources.json_export import import_export, parse_lines, read_lines

CREATED_AT = "2024-01-31T05:18:52.416+01:00"
EMBEDS_JSON = '[{"description":"a\\ud83d\\udc0b"},{}]'
VALID_LINE = (
    '{"message_id":"9223372036854775807","channel_id":"007","author_id":"5",'
    f'"created_at":"{CREATED_AT}","embeds":{EMBEDS_JSON}}}'
)

PARSEABLE_LINES = [
    VALID_LINE,
    f" {VALID_LINE}\r",
    VALID_LINE.replace('{"m', '{"extra":[1,{"a":null}],"m'),
    VALID_LINE.replace('"5"', '"\\u0035"').replace("author_id", "\\u0061uthor_id"),
    *[
        VALID_LINE.replace(EMBEDS_JSON, embeds)
        for embeds in ("null", "[]", '[{"description":null,"n":1e999}]')
    ],
    VALID_LINE.replace(f',"embeds":{EMBEDS_JSON}', ""),
    *[
        VALID_LINE.replace(CREATED_AT, ts)
        for ts in ("2024-02-29T23:59:59Z", "2024-01-01T00:00:00.1-23:59")
    ],
]
INVALID_TIMESTAMPS = [
    "2023-02-29T00:00:00Z",
    "2024-01-01T24:00:00Z",
    "2024-01-01T00:00:60Z",
    "2024-01-01 00:00:00Z",
    "2024-01-01T00:00:00",
    "2024-01-01T00:00:00.1234567Z",
    "2024-01-01T00:00:00+0100",
    "2024-01-01T00:00:00+01:60",
    "0000-01-01T00:00:00Z",
]
INVALID_EMBEDS = [
    '"none"',
    '"[]"',
    "{}",
    "[null]",
    "[[]]",
    '["a"]',
    '[{"description":5}]',
    "0",
]
INVALID_IDS = [
    "5",
    '"-5"',
    '" 5"',
    '"5\\n"',
    '""',
    '"５"',
    "null",
    '"9223372036854775808"',
    '["5"]',
]
CORRUPT_LINES = [
    *[
        None,
        "",
        " ",
        "null",
        "timed out",
        f"[{VALID_LINE}]",
        VALID_LINE[:-1],
        VALID_LINE.replace('"', "'"),
    ],
    *[
        VALID_LINE + suffix
        for suffix in (
            " x",
            ",",
            "]",
            "}",
            VALID_LINE,
            f",{VALID_LINE}",
            ',{"message_id":"1"}]',
        )
    ],
    VALID_LINE.replace('{"m', '{"extra":NaN,"m'),
    VALID_LINE.replace("author_id", "AUTHOR_ID"),
    *[VALID_LINE.replace(CREATED_AT, ts) for ts in INVALID_TIMESTAMPS],
    *[VALID_LINE.replace(EMBEDS_JSON, embeds) for embeds in INVALID_EMBEDS],
    *[VALID_LINE.replace('"5"', value) for value in INVALID_IDS],
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(
        list(enumerate(PARSEABLE_LINES + CORRUPT_LINES)), MESSAGE_LINES_SCHEMA
    )


def test_imports_valid_lines_and_quarantines_corrupt_lines_unchanged(lines, tmp_path):
    messages_df, corrupt_df = import_export(
        lines, f"{tmp_path}/messages", f"{tmp_path}/quarantine"
    )
    assert [
        row.payload for row in corrupt_df.orderBy("line_id").collect()
    ] == CORRUPT_LINES
    assert sorted(row.ingest_seq for row in messages_df.collect()) == list(
        range(len(PARSEABLE_LINES))
    )


def test_parsed_values_are_exact(lines):
    message_df = parse_lines(lines).filter("line_id = 0").select("message.*")
    row = message_df.withColumn("created_at", to_utc_ntz(F.col("created_at"))).first()
    assert row[:4] == (2**63 - 1, 7, 5, datetime(2024, 1, 31, 4, 18, 52, 416000))
    assert [embed.description for embed in row.embeds] == ["a🐋", None]


def test_lines_are_numbered_in_order_across_files(spark, tmp_path):
    (tmp_path / "a.jsonl").write_text("one\n\nthree\n")
    (tmp_path / "b.jsonl").write_text("a fourth line, in the larger file\n")
    numbered_lines = sorted(read_lines(spark, str(tmp_path)).collect())
    assert numbered_lines == [
        (1, "one"),
        (2, ""),
        (3, "three"),
        (4, "a fourth line, in the larger file"),
    ]
