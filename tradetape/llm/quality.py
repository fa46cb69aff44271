"""Line-level quality filtering: drop low-quality lines, then documents that lost too many words.

All logic uses built-in row-level expressions, so the job runs as a single scan with no shuffle.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradetape.llm.columns import let, clean_text_column, with_struct_fields

# In Java regexes, whitespace is only the space and the control characters from tab to CR.
WORD_PATTERN = r"\S+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_NGRAM_SIZE = 5

# Notices that sites put on every page.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "cookie policy",
    "use cookies",
    "uses cookies",
    "terms of use",
    "terms of service",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
)
# Link and button labels that appear on their own line.
NAVIGATION_LABELS = (
    "home",
    "menu",
    "next",
    "previous",
    "back to top",
    "skip to content",
    "read more",
    "click here",
    "sign in",
    "log in",
    "add to cart",
)

_SENTENCE_END_PATTERN = r"""[.!?…:。！？؟।]["'”’»)\]]*+\s*+\z"""
# Three runs of three or more symbols, typical of spam and leftover markup.
_DECORATION_PATTERN = rf"(?s){SYMBOL_PATTERN}{{3,}}+(?>.*?{SYMBOL_PATTERN}{{3,}}+){{2}}"
_MENU_SEPARATOR_CHARS = "|>»›•·"
_MENU_SEPARATOR_PATTERN = rf"\s[{_MENU_SEPARATOR_CHARS}](?=\s)"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    :param min_words: minimum number of words in a document.
    :param max_repeat_percent: maximum percentage of words covered by repeated 5-grams.
    :param max_lost_percent: maximum percentage of words in removed lines.
    :param max_menu_entry_words: a line with two or more separators such as ``|`` is a menu if it
        averages at most this many words per entry.
    :param max_notice_chars: longer lines count as prose even if they contain a boilerplate phrase.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_lost_percent: int = 30
    max_menu_entry_words: int = 4
    max_notice_chars: int = 200
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS


def _line_drop_reason(line: Column, rules: QualityRules) -> Column:
    """Return the first rule that a line fails, or null if it passes all of them.

    The rules are ``boilerplate`` for short notices, ``navigation`` for menus and standalone links,
    and ``punctuation`` for lines with no terminal punctuation or with several runs of symbols.
    """
    is_boilerplate = (F.length(line) <= rules.max_notice_chars) & line.rlike(
        rf"(?iu)\b{_alternation_pattern(rules.boilerplate_phrases)}\b"
    )
    is_nav_label = line.rlike(
        rf"(?iu)\A\W*+{_alternation_pattern(rules.navigation_labels)}\P{{L}}*+\z"
    )
    # Regexes are slow, so run cheap checks first to short-circuit on most lines.
    is_menu = reduce(or_, map(line.contains, _MENU_SEPARATOR_CHARS)) & let(
        _count_matches(line, _MENU_SEPARATOR_PATTERN),
        lambda n_separators: (n_separators >= 2)
        & (
            _count_matches(line, WORD_PATTERN) - n_separators
            <= (n_separators + 1) * rules.max_menu_entry_words
        ),
    )
    ends_sentence = line.endswith(".") | line.rlike(_SENTENCE_END_PATTERN)
    has_symbol_runs = (F.col("n_symbols") >= 9) & line.rlike(_DECORATION_PATTERN)
    return (
        F.when(is_boilerplate, "boilerplate")
        .when(is_nav_label | is_menu, "navigation")
        .when(~ends_sentence | has_symbol_runs, "punctuation")
    )


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add each document's cleaned text, quality metrics and ``kept`` flag.

    - Original text metrics: ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
      ``n_dup_lines`` (non-blank lines that duplicate an earlier one) and ``n_repeat_words`` (words
      covered by a repeated 5-gram). ``base_failed`` is true if the text is too short or too
      repetitive.
    - Cleaning results: ``clean_text``, the lines removed per rule (``n_boilerplate_lines``,
      ``n_navigation_lines``, ``n_unpunctuated_lines``) and their word count, ``n_lost_words``.
      Blank lines are preserved.
    - ``kept``: the document passed the base checks and lost at most ``max_lost_percent``.

    Rows are evaluated independently, including duplicates. Null text is treated as empty and fails.
    """
    text = clean_text_column()
    with_stats = with_struct_fields(documents, _text_stats(text))
    cleaned = with_struct_fields(with_stats, _clean_text(text, rules))
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    within_loss_limit = 100 * F.col("n_lost_words") <= rules.max_lost_percent * n_words
    return cleaned.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_loss_limit}
    )


def _text_stats(text: Column) -> Column:
    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    n_dup_lines = let(
        non_blank_lines,
        lambda lines: _array_size(lines) - _array_size(F.array_distinct(lines)),
    )
    return let(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
        lambda words: F.struct(
            _array_size(words).alias("n_words"),
            F.length(F.concat_ws("", words)).cast("long").alias("word_chars"),
            _count_matches(text, SYMBOL_PATTERN).alias("n_symbols"),
            n_dup_lines.alias("n_dup_lines"),
            _count_repeated_words(words).alias("n_repeat_words"),
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Each n-gram is packed into a long for sorting: hash in the high bits, start index in the low
    bits. Only n-grams that share a hash are then materialised as strings and compared.
    """

    def encode_ngram(start: Column) -> Column:
        ngram_hash = F.hash(
            *[F.get(words, start + offset) for offset in range(REPEAT_NGRAM_SIZE)]
        )
        return F.shiftleft(ngram_hash.cast("long"), 32) + start

    def decode_ngram(code: Column) -> Column:
        start = code.bitwiseAND(2**32 - 1).cast("int")
        ngram = F.concat_ws(" ", F.slice(words, start + 1, REPEAT_NGRAM_SIZE))
        return F.struct(ngram.alias("window"), start.alias("start"))

    codes = F.transform(
        F.sequence(F.lit(0), F.size(words) - REPEAT_NGRAM_SIZE), encode_ngram
    )
    candidates = F.transform(
        _filter_duplicates_by_key(codes, lambda code: F.shiftright(code, 32)),
        decode_ngram,
    )
    starts = F.sort_array(
        _filter_duplicates_by_key(candidates, lambda candidate: candidate["window"])[
            "start"
        ]
    )
    return F.when(
        F.size(words) > REPEAT_NGRAM_SIZE, let(starts, _count_covered_words)
    ).otherwise(0)


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the values whose ``key`` is not unique. Values must sort primarily by that key."""

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda value, i: (key(value) == key(F.get(sorted_values, i - 1)))
            | (key(value) == key(F.get(sorted_values, i + 1))),
        )

    return let(F.sort_array(values), keep_adjacent_duplicates)


def _count_covered_words(starts: Column) -> Column:
    new_word_counts = F.transform(
        starts,
        lambda start, i: F.least(
            start - F.get(starts, i - 1), F.lit(REPEAT_NGRAM_SIZE)
        ),
    )
    return _array_sum(new_word_counts)


def _clean_text(text: Column, rules: QualityRules) -> Column:
    classified_lines = F.transform(
        F.split(text, "\n"),
        lambda line: F.struct(
            line.alias("line"),
            F.when(line.rlike(r"\S"), _line_drop_reason(line, rules)).alias("fault"),
        ),
    )

    def summarise_lines(lines: Column) -> Column:
        valid_lines = F.filter(lines, lambda entry: entry["fault"].isNull())["line"]
        dropped_lines = F.filter(lines, lambda entry: entry["fault"].isNotNull())[
            "line"
        ]

        def count_dropped(reason: str) -> Column:
            return _array_size(F.filter(lines, lambda entry: entry["fault"] == reason))

        return F.struct(
            F.concat_ws("\n", valid_lines).alias("clean_text"),
            count_dropped("boilerplate").alias("n_boilerplate_lines"),
            count_dropped("navigation").alias("n_navigation_lines"),
            count_dropped("punctuation").alias("n_unpunctuated_lines"),
            _array_sum(
                F.transform(
                    dropped_lines, lambda line: _count_matches(line, WORD_PATTERN)
                )
            ).alias("n_lost_words"),
        )

    return let(classified_lines, summarise_lines)


def _alternation_pattern(phrases: tuple[str, ...]) -> str:
    return f"(?:{'|'.join(map(re.escape, phrases)) or '(?!)'})"


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def _array_size(values: Column) -> Column:
    return F.size(values).cast("long")


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)
