"""Test the digest index against a linear scan of all rules, using synthetic URLs."""

import random
import re

import pytest

from tests.compare import assert_matches_sql
from tests.llm.corpora import table, with_conflicting_columns
from tests.test_plans import get_shuffled_columns
from tradetape.errors import SettingsError
from tradetape.llm import queries, url_filter
from tradetape.llm.url_filter import build_index, apply_url_rules
from tradetape.sql_specs import load_sql_spec

RULES_SCHEMA = "verdict string, host string, path string"
EDGE_CASE_URLS = [
    *[
        None,
        "",
        "a.b/a",
        "://",
        "://a.b",
        "x://É.A.B/A",
        "x://b?x://a/",
        "x://a.b#/a",
        "x://ab/a",
    ],
    *[
        "x://a.b:80/a",
        "x://me@a.b/a",
        "x://a.b./a",
        "x://.b/\n",
        "x://" + "a." * 50_000 + "b/a",
    ],
]


def reference_verdict(url: str | None, rules: list[tuple]) -> tuple:
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(domain + prefix), len(domain), domain + prefix, verdict)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(0, 0, None, "unlisted"))[2:]


@pytest.mark.parametrize("index", ["plain", "colliding in many segments", "fetched"])
def test_random_rules_match_linear_scan(spark, monkeypatch, index):
    rng = random.Random(index)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 4)))
        return host, ("/" + "".join(rng.choices("aé/", k=4)))[: rng.randint(0, 5)]

    if index == "fetched":
        monkeypatch.setattr(url_filter, "mounted_path", lambda location: None)
    elif index != "plain":
        monkeypatch.setattr(url_filter, "SEGMENT_KEYS", 40)
    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(60)
    ]
    urls = EDGE_CASE_URLS * 2 + [
        "https://{}{}?q".format(*generate_host_and_path()) for _ in range(500)
    ]
    pages_df = with_conflicting_columns(
        table(spark, [(url,) for url in urls], "url string"), "host", "rule"
    )
    rule_index = build_index(
        table(spark, rules, RULES_SCHEMA), digest_bits=64 if index == "plain" else 3
    )
    verdicts_df = apply_url_rules(pages_df, rule_index, "unlisted").select(
        "host", "path", "rule", "verdict"
    )
    assert verdicts_df.collect() == [reference_verdict(url, rules) for url in urls]


def test_empty_tables(spark):
    index = build_index(table(spark, [], RULES_SCHEMA))
    pages_df = table(spark, [("x://a/",)], "url string")
    assert apply_url_rules(pages_df, index).collect() == [
        ("x://a/", "a", "/", None, "allow")
    ]
    assert apply_url_rules(pages_df.limit(0), index).collect() == []


def test_invalid_rules_are_rejected(spark):
    rules = [
        ("maybe", "a", "/"),
        ("block", None, "/"),
        ("block", "a", "b"),
        ("block", "a", None),
    ]
    with pytest.raises(SettingsError, match="3 URL rules"):
        build_index(table(spark, rules, RULES_SCHEMA))


def test_on_sample_data_without_shuffle(spark, medium_dir):
    verdicts_df = queries.url_verdicts(spark, medium_dir)
    assert get_shuffled_columns(verdicts_df) == []
    assert (
        assert_matches_sql(verdicts_df, medium_dir, load_sql_spec("url_verdicts")) > 0
    )
