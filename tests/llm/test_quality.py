"""Test quality metrics against a pure-Python reference, and check each line filter rule."""

import random
import re
from collections import Counter

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    read_sample_rows,
    with_conflicting_columns,
    words,
)
from tests.test_plans import get_query_plan
from tradetape.llm import queries
from tradetape.llm.quality import evaluate_quality

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def plain_figures(text: str | None) -> tuple:
    text = text or ""
    tokens = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        s + n
        for s, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens),
    )


def test_metrics_match_reference_on_edge_case_and_random_texts(spark):
    rng = random.Random(0)
    fragments = ["a", "a", "b", "#é", " ", " ", " ", "\n", "\r\n", "\x0b"]
    texts = EDGE_CASE_TEXTS * 2 + [
        "".join(rng.choices(fragments, k=n)) for n in [*range(150), 100_000]
    ]
    texts += ["a " * count for count in (4, 5, 6)]
    quality_df = evaluate_quality(
        with_conflicting_columns(documents(spark, texts), "kept", "n_words")
    )
    assert quality_df.select(METRIC_COLUMNS).collect() == list(
        map(plain_figures, texts)
    )
    assert quality_df.filter(
        "base_failed AND kept OR kept IS NULL OR words <> 'mine'"
    ).isEmpty()
    assert evaluate_quality(documents(spark, [])).collect() == []


def test_each_line_rule_removes_matching_lines(spark):
    # The page content is synthetic.
    prose = [" ".join(words(random.Random(0), 60)) + ".", "", "“Is it?” \r"]
    prose.append("Our privacy policy " * 20 + "!")
    noise = [
        "Home | Shop | About us.",
        "» Read more…",
        "This site USES COOKIES.",
        "no full stop",
    ]
    prose.append("This is ***still*** prose.")
    noise.append("Buy$$$ it### now***!")
    (row,) = evaluate_quality(
        documents(spark, ["\n".join(noise[:2] + prose + noise[2:])])
    ).collect()
    assert row.clean_text == "\n".join(prose)
    assert (
        row.n_navigation_lines,
        row.n_boilerplate_lines,
        row.n_unpunctuated_lines,
    ) == (2, 1, 2)
    assert row.n_lost_words == 19


def test_keeps_documents_at_each_threshold_and_rejects_those_beyond(spark):
    unique_words = words(random.Random(0), 100)
    cases = {
        " ".join(unique_words[:10]) + ".": True,
        " ".join(unique_words[:9]) + ".": False,
        " ".join(unique_words[:5] + unique_words[:45]) + ".": True,
        " ".join(unique_words[:5] + unique_words[:44]) + ".": False,
        " ".join(unique_words[:70]) + ".\n" + " ".join(unique_words[70:]): True,
        " ".join(unique_words[:69]) + ".\n" + " ".join(unique_words[69:]): False,
    }
    assert (
        dict(evaluate_quality(documents(spark, cases)).select("text", "kept").collect())
        == cases
    )


def test_matches_reference_on_sample_data_without_shuffles_or_python_udfs(
    spark, medium_dir
):
    quality_df = queries.quality_verdicts(spark, medium_dir)
    assert not re.search("Python|Arrow|Exchange", get_query_plan(quality_df))
    rows_by_id = {row.doc_id: row for row in quality_df.collect()}
    for row in read_sample_rows(medium_dir, "documents"):
        assert rows_by_id[row["doc_id"]][1:7] == plain_figures(row["text"])
    high_quality_rows = [
        rows_by_id[row["doc_id"]]
        for row in read_sample_rows(medium_dir, "labels")
        if row["quality"]
    ]
    assert sum(
        not row.kept and not row.base_failed for row in high_quality_rows
    ) <= 0.02 * len(high_quality_rows)
