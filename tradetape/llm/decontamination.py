"""Find benchmark passages in documents with a prefix-filtered set join, using built-in expressions.

Each item is split into windows, and each window is represented as a set of (shingle, offset) pairs.
A passage that contains enough of that set must contain one of its rarest shingles: the window's
prefix. Only prefixes are joined to the corpus, so common phrases generate no candidates. Candidates
that pass the length and position filters are verified against the actual words. The scan retains
the words of matching shingles, so each text is read once and never shuffled.
(Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", WWW 2008.)
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradetape.errors import SettingsError
from tradetape.llm.columns import (
    ascii_lower,
    broadcast_if_light,
    let,
    broadcast_or_salted_join,
    clean_text_column,
    prefilter_by_key,
    temp_column_name,
    with_struct_fields,
)
from tradetape.operators.skew import lookup_join
from tradetape.workspace import get_observed_metrics, row_count, write_step

# Split words on every non-alphanumeric ASCII character. The characters are listed individually
# because Java's regex engine uses a lookup table for those, but tests ranges one by one.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
WORD_PATTERN = f"[^{_SEPARATORS}]+"


@dataclass(frozen=True)
class OverlapConfig:
    """Settings that define a match with a benchmark item.

    :param window_words: the window size in words. A shorter item forms a single window.
    :param shingle_words: the shingle size in words. A shorter window forms a single shingle.
    :param containment_percent: the percentage of a window's shingles that a passage of the same
        length must contain at the same offsets. 100 requires an exact word-for-word match.
    """

    window_words: int = 10
    shingle_words: int = 4
    containment_percent: int = 100

    def __post_init__(self):
        sizes_valid = min(self.window_words, self.shingle_words) >= 1
        if not (sizes_valid and 0 < self.containment_percent <= 100):
            raise SettingsError(f"Not a usable overlap: {self}")

    def width(self, words: Column) -> Column:
        """Return the number of words per shingle for a window."""
        return F.least(F.size(words), F.lit(self.shingle_words))

    def shingles(self, words: Column) -> Column:
        """Return the shingles of a window, in order."""
        return _ngrams(words, self.width(words))

    def needed(self, n_shingles: Column) -> Column:
        """Return how many of a window's ``n_shingles`` a passage must match."""
        return F.ceil(n_shingles * self.containment_percent / 100).cast("int")


def mark_contamination(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Annotate each document with the overlap between its full ``text`` and the benchmark's.

    Adds ``n_words``, ``hit_spans`` (0-based start word and length of each matching window),
    ``n_hit`` (words covered by those spans), ``item_ids`` (sorted distinct IDs of the matching
    items) and ``contaminated``. Matching ignores ASCII case and ASCII punctuation.

    Every row gets its own result, even if its ``doc_id`` is null or duplicated. Null text is
    treated as empty in both inputs. Items with a null ``item_id`` produce hits but are not listed.
    """
    key_col = temp_column_name()
    hit_col = temp_column_name()
    hits = broadcast_if_light(_find_hits(documents, benchmark, config))
    n_words = F.regexp_count(clean_text_column(), F.lit(WORD_PATTERN)).cast("long")
    # Derive columns from the text before the join, so it isn't shuffled if the caller drops it.
    keyed_docs = documents.withColumns({"n_words": n_words, key_col: _row_key()})
    hit = F.col(hit_col)
    return (
        keyed_docs.join(
            hits.select(F.struct("*").alias(hit_col)),
            F.col(key_col) == hit["row"],
            "left",
        )
        .withColumns(
            {
                "hit_spans": F.coalesce(hit["hit_spans"], F.array()),
                "n_hit": F.coalesce(hit["n_hit"], F.lit(0)),
                "item_ids": F.coalesce(hit["item_ids"], F.array()),
                "contaminated": hit.isNotNull(),
            }
        )
        .drop(key_col, hit_col)
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the rows that :func:`mark_contamination` would not flag, unchanged."""
    key_col = temp_column_name()
    hit_keys = broadcast_if_light(
        _materialize_row_keys(_find_hits(documents, benchmark, config))
    ).toDF(key_col)
    return documents.join(hit_keys, _row_key() == F.col(key_col), "anti")


def _find_hits(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return ``hit_spans``, ``n_hit`` and ``item_ids`` for each ``row`` that matches a window."""
    texts = documents.select(_row_key().alias("row"), "text")
    windows = write_step(
        _build_windows(benchmark, config),
        widths=F.collect_set(config.width(F.col("words"))),
        bytes=F.sum(_estimate_window_bytes(F.col("words"), F.col("item_ids"))),
    )
    shingles = windows.select(
        "window",
        F.size("words").alias("length"),
        F.posexplode(config.shingles(F.col("words"))).alias("offset", "shingle"),
    ).withColumn(
        "shingle", _shingle_hash(F.col("shingle"), F.lit(0), config.shingle_words)
    )
    query_shingles = write_step(
        shingles.select("shingle").distinct(), bytes=16 * F.count("*")
    )
    occurrences = write_step(
        _find_shingle_occurrences(
            texts,
            query_shingles,
            sorted(get_observed_metrics(windows)["widths"] or [1]),
        )
    )

    prefixes = write_step(_select_prefix_shingles(shingles, occurrences, config))
    start = F.col("position") - F.col("offset")
    candidate_starts = write_step(
        lookup_join(occurrences, prefixes, "shingle", table_rows=row_count(prefixes))
        .filter((start >= 0) & (start + F.col("length") <= F.col("n_words")))
        .select("row", "window", start.alias("start"))
    )
    candidates = (
        broadcast_or_salted_join(candidate_starts, windows, "window")
        .groupBy("row")
        .agg(F.collect_set(F.struct("start", "words", "item_ids")).alias("candidates"))
    )
    candidate_docs = _collect_known_words(
        prefilter_by_key(occurrences, _materialize_row_keys(candidate_starts), "row")
    ).join(candidates, "row")
    words = _pad_unknown_words(F.col("known"))
    verified = with_struct_fields(
        candidate_docs, _verify_candidates(words, F.col("candidates"), config)
    )
    item_id_bytes = F.octet_length(F.col("item_ids").cast("string")) + 16 * F.size(
        "item_ids"
    )
    return write_step(
        verified.filter("n_hit > 0").drop("known", "candidates"),
        bytes=F.sum(32 * F.size("hit_spans") + item_id_bytes + 96),
    )


def _words() -> Column:
    return F.regexp_extract_all(
        ascii_lower(clean_text_column()), F.lit(WORD_PATTERN), 0
    )


def _row_key() -> Column:
    """Build a join key that distinguishes documents even if ``doc_id`` is duplicated or null."""
    return F.struct("doc_id", F.xxhash64(clean_text_column()).alias("text_hash"))


def _materialize_row_keys(rows: DataFrame) -> DataFrame:
    """Materialize the distinct ``row`` keys, recording their estimated broadcast size."""
    return write_step(rows.select("row").distinct(), bytes=48 * F.count("*"))


def _ngrams(words: Column, width: Column) -> Column:
    """Return all n-grams of ``width`` words."""
    starts = F.sequence(F.lit(1), F.size(words) - width + 1)
    return F.transform(starts, lambda start: F.slice(words, start, width))


def _shingle_hash(words: Column, start: Column, width: int) -> Column:
    """Hash up to ``width`` words from ``start``; out-of-range positions don't affect the hash."""
    return F.xxhash64(*[F.get(words, start + offset) for offset in range(width)])


def _estimate_window_bytes(words: Column, item_ids: Column) -> Column:
    concatenated = F.concat_ws("", words, item_ids.cast("array<string>"))
    return F.octet_length(concatenated) + 16 * (F.size(words) + F.size(item_ids) + 4)


def _build_windows(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return each distinct ``window`` with its ``words`` and the ``item_ids`` it occurs in."""
    items = with_struct_fields(
        benchmark.select("item_id", "text"), F.struct(_words().alias("all"))
    )
    length = F.least(F.size("all"), F.lit(config.window_words))
    return (
        items.filter(length > 0)
        .select("item_id", F.explode(_ngrams(F.col("all"), length)).alias("words"))
        .groupBy("words")
        .agg(F.collect_set("item_id").alias("item_ids"))
        .withColumn("window", F.unhex(F.sha2(F.concat_ws(" ", "words"), 256)))
    )


def _find_shingle_occurrences(
    texts: DataFrame, query_shingles: DataFrame, widths: list[int]
) -> DataFrame:
    """Return every corpus ``position`` where a query ``shingle`` starts, with its words (``run``)."""
    tokenized = with_struct_fields(texts, F.struct("row", _words().alias("all")))
    exploded = tokenized.select(
        "row", "all", F.posexplode_outer("all").alias("position", "word")
    )
    hashes = [_shingle_hash(F.col("all"), F.col("position"), width) for width in widths]
    shingles = exploded.select(
        "*", F.posexplode(F.array(hashes)).alias("kind", "shingle")
    ).select(
        "row",
        F.size("all").alias("n_words"),
        "position",
        "shingle",
        F.slice("all", F.col("position") + 1, F.lit(widths)[F.col("kind")]).alias(
            "run"
        ),
    )
    # Use an inner join: Spark would push a semi join below the slice, and shuffle the full word
    # array with every position.
    return shingles.join(broadcast_if_light(query_shingles), "shingle")


def _select_prefix_shingles(
    shingles: DataFrame, occurrences: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Select each window's rarest shingles in the corpus; any match must contain at least one."""
    frequencies = write_step(occurrences.groupBy("shingle").count())
    sort_key = F.struct(
        F.coalesce("count", F.lit(0)).alias("count"), "offset", "shingle"
    )
    n_shingles = F.size("ordered")
    prefix = F.slice("ordered", 1, n_shingles - config.needed(n_shingles) + 1)
    return (
        lookup_join(shingles, frequencies, "shingle", "left", row_count(frequencies))
        .groupBy("window", "length")
        .agg(F.sort_array(F.collect_list(sort_key)).alias("ordered"))
        .select("window", "length", F.inline(prefix))
        .filter("count > 0")
        .drop("count")
    )


def _collect_known_words(occurrences: DataFrame) -> DataFrame:
    """Collect the sorted (position, word) pairs of each row's matched shingles into ``known``."""
    entry = F.struct((F.col("position") + F.col("step")).alias("position"), "word")
    return (
        occurrences.select("row", "position", F.posexplode("run").alias("step", "word"))
        .groupBy("row")
        .agg(F.sort_array(F.collect_set(entry)).alias("known"))
    )


def _pad_unknown_words(known_words: Column) -> Column:
    """Rebuild the word array, with empty strings for words that are in no query shingle."""

    def prepend_padding(entry: Column, index: Column) -> Column:
        prev_position = F.coalesce(F.get(known_words, index - 1)["position"], F.lit(-1))
        padding = F.array_repeat(F.lit(""), entry["position"] - prev_position - 1)
        return F.array_append(padding, entry["word"])

    return F.flatten(F.transform(known_words, prepend_padding))


def _verify_candidates(
    words: Column, candidates: Column, config: OverlapConfig
) -> Column:
    """Verify a document's candidates against its words, and summarize the confirmed hits."""

    def is_match(words: Column, candidate: Column) -> Column:
        window = candidate["words"]
        passage = F.slice(words, candidate["start"] + 1, F.size(window))
        shingle_arrays = config.shingles(window), let(passage, config.shingles)
        return let(
            F.zip_with(*shingle_arrays, F.equal_null),
            lambda is_equal: F.size(F.array_remove(is_equal, False))
            >= config.needed(F.size(is_equal)),
        )

    def summarize_hits(hits: Column) -> Column:
        # Encode spans as longs: Spark deduplicates structs pairwise, but numbers by hashing.
        base = F.lit(config.window_words + 1).cast("long")
        encoded_spans = F.transform(
            hits, lambda hit: hit["start"] * base + F.size(hit["words"])
        )
        spans = F.transform(
            F.sort_array(F.array_distinct(encoded_spans)),
            lambda n: F.struct(
                F.floor(n / base).alias("start"), (n % base).alias("length")
            ),
        )
        positions = F.transform(
            spans,
            lambda span: F.sequence(span["start"], span["start"] + span["length"] - 1),
        )
        return F.struct(
            spans.alias("hit_spans"),
            F.size(F.array_distinct(F.flatten(positions))).cast("long").alias("n_hit"),
            F.sort_array(F.array_distinct(F.flatten(hits["item_ids"]))).alias(
                "item_ids"
            ),
        )

    hits = let(
        words,
        lambda doc_words: F.filter(
            candidates, lambda candidate: is_match(doc_words, candidate)
        ),
    )
    return let(hits, summarize_hits)
