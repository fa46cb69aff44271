"""Allow or block URLs by host and path rules, looked up in sorted arrays of 64-bit digests.

Tasks write the rules to index segments in the shared directory. Filter tasks memory-map the
segments, so all workers on a node share one copy and only the pages a lookup touches are read.
URLs are evaluated during the scan with no shuffle, regardless of host skew.
"""

import math
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradetape.errors import SettingsError
from tradetape.llm.batches import chunked_udf, concat_ranges
from tradetape.llm.columns import ascii_lower, clean_text_column, with_struct_fields
from tradetape.llm.task_files import create_file, mounted_path
from tradetape.workspace import (
    get_observed_metrics,
    row_count,
    new_scratch_path,
    write_step,
)

# Lookup result codes. Besides the rules, the index stores their hosts, each suffixed with a marker
# that no host or path can contain, so path prefixes are only probed for hosts that have rules.
ABSENT, HAS_RULES, ALLOW, BLOCK = range(4)
VERDICTS = {ALLOW: "allow", BLOCK: "block"}
HOST_MARKER = "#"

SEGMENT_KEYS = 1_000_000
# If the shared directory is not mounted, every node downloads the index to local disk.
MAX_FETCHED_BYTES = 8 << 30

# Must match the seed of Spark's xxhash64, which computes the index digests.
_SEED = 42


class RuleIndex(NamedTuple):
    """Segment locations and key length statistics of an index, split by digest modulo ``count``."""

    segments: dict[int, str]
    count: int
    digest_shift: int
    longest_host: int
    path_lengths: list[int]

    def look_up(self, keys: list[str]) -> np.ndarray:
        """Return each key's result code, comparing stored keys to rule out hash collisions."""
        hashes = (xxhash.xxh64_intdigest(key.encode(), _SEED) for key in keys)
        digests = np.fromiter(hashes, np.uint64).view(np.int64) >> self.digest_shift
        key_array = pa.array(keys, pa.string())
        codes = np.full(len(keys), ABSENT)
        for segment_id, location in self.segments.items():
            key_idx = np.flatnonzero(digests % self.count == segment_id)
            segment = _memory_map_segment(location)
            stored_digests = segment["digest"].to_numpy()
            starts = np.searchsorted(stored_digests, digests[key_idx], "left")
            match_counts = (
                np.searchsorted(stored_digests, digests[key_idx], "right") - starts
            )
            key_idx = np.repeat(key_idx, match_counts)
            row_idx = concat_ranges(starts, match_counts)
            is_match = np.asarray(
                pc.equal(segment["key"].take(row_idx), key_array.take(key_idx))
            )
            codes[key_idx[is_match]] = segment["answer"].to_numpy()[row_idx[is_match]]
        return codes

    def best_rules(self, targets: list[str]) -> dict[int, tuple[str, int]]:
        """Map the position of each matched host-and-path to its longest rule and result code."""
        host_paths = [
            (target[:end], target[end:])
            for target in targets
            for end in [_host_end(target)]
        ]
        domains = [
            (row, domain)
            for row, (host, _) in enumerate(host_paths)
            for domain in self._domains(host)
        ]
        has_rules = self.look_up([domain + HOST_MARKER for _, domain in domains])
        candidates = [
            (row, domain + host_paths[row][1][:length])
            for row, domain in map(domains.__getitem__, np.flatnonzero(has_rules))
            for length in self.path_lengths
            if length <= len(host_paths[row][1])
        ]
        best = {}
        # Longer hosts come first, so they win ties.
        for (row, rule), code in zip(
            candidates, self.look_up([rule for _, rule in candidates])
        ):
            if code and (row not in best or len(rule) > len(best[row][0])):
                best[row] = (rule, code)
        return best

    def _domains(self, host: str) -> Iterator[str]:
        """Yield the host and its parent domains, skipping any longer than the longest rule host."""
        if len(host) <= self.longest_host:
            yield host
        dot = host.find(".", max(len(host) - self.longest_host - 1, 0))
        while dot >= 0:
            yield host[dot + 1 :]
            dot = host.find(".", dot + 1)


def _host_end(target: str) -> int:
    return len(target.partition("/")[0])


def _memory_map_segment(location: str) -> pa.RecordBatch:
    path = mounted_path(location) or SparkFiles.get(location.rpartition("/")[2])
    return pa.ipc.open_file(pa.memory_map(path)).get_batch(0)


def build_index(rules: DataFrame, digest_bits: int = 64) -> RuleIndex:
    """Build an index from rules with ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).

    A null or empty path matches every path. If two rules differ only in verdict, block wins. Raises
    ``SettingsError`` if a rule lacks a valid host or verdict, or has a non-empty path that does
    not start with ``/``.

    :param digest_bits: fewer bits cause more hash collisions but do not affect results.
    """
    spark = rules.sparkSession
    shift = 64 - digest_bits
    host = ascii_lower(clean_text_column("host"))
    path = clean_text_column("path")
    verdict = clean_text_column("verdict")
    code = F.when(verdict == VERDICTS[BLOCK], BLOCK).when(
        verdict == VERDICTS[ALLOW], ALLOW
    )
    is_valid = (
        code.isNotNull() & host.rlike(r"\A[^/?#]+\z") & path.rlike(r"\A(/[^?#]*)?\z")
    )
    validated = write_step(
        rules.select(host, path, code, is_valid).toDF(
            "host", "path", "answer", "is_usable"
        ),
        unusable=F.count_if(~F.col("is_usable")),
        longest_host=F.max(F.length("host")),
        path_lengths=F.collect_set(F.length("path")),
        bytes=F.sum(2 * F.octet_length("host") + F.octet_length("path") + 40),
    )
    metrics = get_observed_metrics(validated)
    if metrics["unusable"]:
        raise SettingsError(
            f"{metrics['unusable']} URL rules lack a usable host, path or verdict"
        )
    index_dir = new_scratch_path(spark, "url-index")
    index_id = uuid.uuid4().hex
    is_mounted = mounted_path(index_dir) is not None
    if not is_mounted and (metrics["bytes"] or 0) > MAX_FETCHED_BYTES:
        raise SettingsError(
            "These URL rules are too many to copy: mount the shared folder"
        )

    def write_segment(entries: pa.Table) -> pa.Table:
        segment_id = entries["segment"][0].as_py()
        location = f"{index_dir}/{index_id}-{segment_id}.arrow"
        ordered = entries.drop_columns("segment").sort_by("digest").combine_chunks()
        with create_file(location) as stream, pa.ipc.new_file(
            stream, ordered.schema
        ) as writer:
            writer.write_table(ordered)
        return pa.table({"segment": [segment_id], "location": [location]})

    num_segments = max(math.ceil(2 * row_count(validated) / SEGMENT_KEYS), 1)
    entries = validated.select(F.concat("host", "path").alias("key"), "answer").union(
        validated.select(F.concat("host", F.lit(HOST_MARKER)), F.lit(HAS_RULES))
    )
    segment_files = (
        entries.groupBy("key")
        .agg(F.max("answer").alias("answer"))
        .withColumn("digest", F.shiftright(F.xxhash64("key"), shift))
        .withColumn("segment", F.pmod("digest", F.lit(num_segments)))
        .groupBy("segment")
        .applyInArrow(write_segment, "segment long, location string")
    )
    segments = dict(segment_files.collect())
    if not is_mounted:
        for location in segments.values():
            spark.sparkContext.addFile(location)
    path_lengths = sorted(metrics["path_lengths"])
    return RuleIndex(
        segments, num_segments, shift, metrics["longest_host"] or 0, path_lengths
    )


def parse_host_and_path(url: Column) -> Column:
    """Extract the ASCII-lowercased ``host`` after the first ``://`` and the ``path`` that follows.

    The host extends to the next ``/``, ``?`` or ``#``, so it includes any port or user name.
    """
    host, path = (
        F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return F.struct(ascii_lower(host).alias("host"), path.alias("path"))


def apply_url_rules(
    pages: DataFrame, index: RuleIndex, default: str = "allow"
) -> DataFrame:
    """Add the ``host``, ``path``, matching ``rule`` and ``verdict`` for each ``url``.

    A rule matches its host and all subdomains by path prefix. The longest rule wins, with ties
    going to the longer host. If no rule matches, ``rule`` is null and the verdict is ``default``.
    A URL that is null or lacks ``://`` gets an empty host and path and matches no rule. Rows,
    including duplicates, are evaluated independently.
    """

    def match_batch(targets: pa.Array) -> tuple:
        rules = [None] * len(targets)
        verdicts = [default] * len(targets)
        for row, (rule, code) in index.best_rules(targets.to_pylist()).items():
            rules[row], verdicts[row] = rule, VERDICTS[code]
        return rules, verdicts

    parsed = with_struct_fields(pages, parse_host_and_path(clean_text_column("url")))
    match_udf = chunked_udf("rule string, verdict string", match_batch)
    return with_struct_fields(parsed, match_udf(F.concat("host", "path")))
