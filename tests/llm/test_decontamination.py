"""Test the prefix-filtered join against a brute-force comparison of all windows and passages."""

import math
import random
import re

import pytest

from tests.compare import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    table,
    with_conflicting_columns,
    make_documents_df,
    words,
)
from tests.test_plans import get_shuffled_columns
from tradetape.llm import decontamination, queries
from tradetape.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    mark_contamination,
)
from tradetape.sql_specs import load_sql_spec

BENCHMARK_SCHEMA = "item_id long, text string"


def reference_tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_overlap(
    text: str | None, items: list[tuple], config: OverlapConfig
) -> tuple:
    doc_words = reference_tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = reference_tokenize(item_text)
        window_size = min(len(item_words), config.window_words)
        shingle_size = min(window_size, config.shingle_words)
        offsets = range(window_size - shingle_size + 1)
        for item_start in (
            range(len(item_words) - window_size + 1) if window_size else ()
        ):
            for doc_start in range(len(doc_words) - window_size + 1):
                passage, window = (
                    doc_words[doc_start : doc_start + window_size],
                    item_words[item_start : item_start + window_size],
                )
                num_matches = sum(
                    passage[o : o + shingle_size] == window[o : o + shingle_size]
                    for o in offsets
                )
                if num_matches >= math.ceil(
                    len(offsets) * config.containment_percent / 100
                ):
                    hit_positions.update(range(doc_start, doc_start + window_size))
                    item_ids.add(item_id)
    return (
        len(doc_words),
        len(hit_positions),
        sorted(item_ids - {None}),
        bool(hit_positions),
    )


@pytest.mark.parametrize(
    "overlap, is_large", [(OverlapConfig(), False), (OverlapConfig(8, 2, 70), True)]
)
def test_dense_overlaps_match_brute_force(spark, request, overlap, is_large):
    if is_large:
        request.getfixturevalue("nothing_is_small")
    rng = random.Random(0)

    def random_text(num_words: int) -> str:
        return "".join(
            rng.choice("aAb") + rng.choice([" ", ", ", "_\n"]) for _ in range(num_words)
        )

    items = [
        (n, random_text(num_words)) for n, num_words in enumerate([7, 9, 10, 11, 25])
    ]
    items += [
        (10, items[2][1]),
        (3, "É a"),
        (None, "ONE!"),
        (5, None),
        (6, "?!"),
        (7, "x y z"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *map(random_text, range(0, 120, 4)),
        "É a",
        "é a",
        "x y",
        "w x y z",
        items[2][1],
    ]
    rows = [
        *enumerate(texts),
        (None, items[4][1]),
        (None, "clean"),
        (0, "x y z"),
        (0, "x y z"),
    ]
    marked_df = mark_contamination(
        with_conflicting_columns(make_documents_df(spark, rows), "n_hit"),
        table(spark, items * 2, BENCHMARK_SCHEMA),
        overlap,
    )
    result = marked_df.select(
        "text", "n_words", "n_hit", "item_ids", "contaminated"
    ).collect()
    expected = [(text, *reference_overlap(text, items, overlap)) for _, text in rows]
    assert sorted(map(tuple, result), key=str) == sorted(expected, key=str)


def test_drops_long_document_ending_in_ten_word_overlap_but_not_nine(spark):
    rng = random.Random(1)
    item, filler = words(rng, 30), words(rng, 100_000)
    texts = [filler + item[5:15], filler + item[5:14]]
    docs_df = with_conflicting_columns(documents(spark, texts), "contaminated")
    clean_df = drop_contaminated(
        docs_df, table(spark, [(1, " ".join(item))], BENCHMARK_SCHEMA)
    )
    assert (clean_df.columns, clean_df.collect()) == (
        docs_df.columns,
        docs_df.collect()[1:],
    )


def test_marks_every_word_of_long_fully_contaminated_document(spark):
    marked_df = mark_contamination(
        documents(spark, ["a " * 100_000]), table(spark, [(1, "A")], BENCHMARK_SCHEMA)
    )
    assert marked_df.selectExpr("n_hit", "hit_spans[7]").collect() == [
        (100_000, (7, 1))
    ]


def test_shingles_separated_by_other_words_are_not_treated_as_adjacent(spark):
    item = "a b c d e f g h i j"
    texts = [f"x y {item} z", "a b c d e f g x y e f g h i j", "a b c d e x g h i j"]
    docs_df = documents(spark, texts)
    benchmark_df = table(spark, [(1, item)], BENCHMARK_SCHEMA)
    for config, expected in [
        (OverlapConfig(), [10, 0, 0]),
        (OverlapConfig(10, 4, 40), [10, 15, 10]),
    ]:
        marked_df = mark_contamination(docs_df, benchmark_df, config).orderBy("doc_id")
        assert [row.n_hit for row in marked_df.collect()] == expected


def test_does_not_shuffle_text_when_broadcast_is_disabled(
    spark, small_dir, nothing_is_small, monkeypatch
):
    shuffled_columns = []
    original_write_step = decontamination.write_step

    def write_step_spy(df, **metrics):
        shuffled_columns.extend(get_shuffled_columns(df))
        return original_write_step(df, **metrics)

    monkeypatch.setattr(decontamination, "write_step", write_step_spy)
    shuffled_columns.extend(
        get_shuffled_columns(queries.benchmark_overlap(spark, small_dir))
    )
    assert any("run#" in columns for columns in shuffled_columns)
    assert not any(re.search(r"\b(text|all)#", columns) for columns in shuffled_columns)


def test_handles_empty_inputs(spark):
    empty_benchmark_df = table(spark, [], BENCHMARK_SCHEMA)
    assert drop_contaminated(documents(spark, ["a"]), empty_benchmark_df).collect() == [
        (0, "a")
    ]
    assert (
        mark_contamination(
            documents(spark, []), table(spark, [(1, "a")], BENCHMARK_SCHEMA)
        ).collect()
        == []
    )


def test_matches_sql_spec_on_sample_data(spark, small_dir):
    result_df = queries.benchmark_overlap(spark, small_dir)
    assert_matches_sql(result_df, small_dir, load_sql_spec("benchmark_overlap"))
    assert not result_df.filter("contaminated").isEmpty()
