"""Build a sorted index of the captures in WARC archives using an external merge sort.

Each archive is read once to produce sorted runs. Spark range-partitions the runs into partitions of
bounded size, and each partition merges its slices of the runs with a loser tree. The sort key ends
with the record's file and offset, so even a single URL's history can span multiple partitions.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime
from itertools import islice, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tradetape.llm.batches import find_run_starts
from tradetape.llm.task_files import open_file
from tradetape.llm.warc import PAGE_ID_FIELD
from tradetape.llm.warc_records import WarcRecord, payload_digest, read_records, url_key
from tradetape.operators.skew import lookup_join
from tradetape.session import shuffle_parallelism
from tradetape.workspace import row_count, write_step

# Maximum captures per sorted run, and the approximate number merged by each task.
CAPTURES_PER_RUN = 50_000

SORT_KEY = ("url_key", "timestamp", "record_id", "file", "offset")
CAPTURE_SCHEMA = pa.schema(
    {
        "url_key": pa.string(),
        "timestamp": pa.string(),
        "record_id": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "record_type": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "refers_to_record": pa.string(),
    }
)
_RUN_ENTRY_SCHEMA = pa.schema(
    [*CAPTURE_SCHEMA, ("run", pa.int64()), ("place", pa.int64())]
)


def merge_runs(runs: Sequence[Iterable]) -> Iterator:
    """Perform a stable k-way merge of sorted runs using a loser tree; earlier runs win ties.

    Each internal node stores the run that lost the comparison at that node. After the winner yields
    a value, only its path to the root is recomputed, which takes one comparison per level.
    """
    iterators = [iter(run) for run in runs]
    num_runs = len(runs)

    def read_next(run_idx: int) -> tuple:
        for value in iterators[run_idx]:
            return False, value, run_idx
        return True, run_idx

    if not num_runs:
        return
    heads = [read_next(run_idx) for run_idx in range(num_runs)]
    losers = [0] * num_runs
    winners = [0] * num_runs + list(range(num_runs))
    for node in reversed(range(1, num_runs)):
        child_winners = winners[2 * node : 2 * node + 2]
        winners[node], losers[node] = sorted(child_winners, key=heads.__getitem__)
    winner = winners[1]
    while not heads[winner][0]:
        yield heads[winner][1]
        heads[winner] = read_next(winner)
        node = (winner + num_runs) // 2
        while node:
            if heads[losers[node]] < heads[winner]:
                losers[node], winner = winner, losers[node]
            node //= 2


def build_index(
    archives_df: DataFrame, output_path: str, run_captures: int = CAPTURES_PER_RUN
) -> DataFrame:
    """Index the response and revisit records of each archive ``file`` into a new Parquet table.

    Read in file name order, the output is globally sorted by ``url_key`` and ``timestamp`` (UTC,
    microsecond precision), with ties broken by record id, file and offset. A response's digest and
    size are computed from the payload that was read. Archive paths are deduplicated, empty input
    produces an empty index, and a corrupt archive fails the job.
    """
    spark = archives_df.sparkSession
    files_df = (
        archives_df.select("file")
        .dropna()
        .repartition(shuffle_parallelism(spark), "file")
        .distinct()
    )

    def generate_sorted_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["file"].to_pylist()):
            captures = _read_captures(path)
            while run := list(islice(captures, run_captures)):
                run_id = run[0]["offset"]
                run.sort(key=lambda capture: [capture[column] for column in SORT_KEY])
                for position, capture in enumerate(run):
                    capture.update(run=run_id, place=position)
                yield pa.RecordBatch.from_pylist(run, _RUN_ENTRY_SCHEMA)

    runs_df = write_step(
        files_df.mapInArrow(generate_sorted_runs, from_arrow_schema(_RUN_ENTRY_SCHEMA))
    )
    num_partitions = max(
        math.ceil(row_count(runs_df) / run_captures),
        spark.sparkContext.defaultParallelism,
    )
    # A shuffle does not preserve row order, so restore the run order within each partition.
    partitioned_df = runs_df.repartitionByRange(
        num_partitions, *SORT_KEY
    ).sortWithinPartitions("file", "run", "place")
    partitioned_df.mapInArrow(
        _merge_range, from_arrow_schema(CAPTURE_SCHEMA)
    ).write.parquet(output_path)
    return spark.read.schema(from_arrow_schema(CAPTURE_SCHEMA)).parquet(output_path)


def _read_captures(path: str) -> Iterator[dict]:
    with open_file(path) as stream:
        for offset, length, record in read_records(stream):
            if record.headers["warc-type"] in ("response", "revisit"):
                yield _parse_capture(record) | {
                    "file": path,
                    "offset": offset,
                    "length": length,
                }


def _parse_capture(record: WarcRecord) -> dict:
    headers = record.headers
    page_id = headers.get(PAGE_ID_FIELD.lower())
    captured_at = datetime.fromisoformat(headers["warc-date"]).astimezone(UTC)
    capture = {
        "url_key": url_key(headers["warc-target-uri"]),
        "timestamp": captured_at.isoformat(timespec="microseconds").replace(
            "+00:00", "Z"
        ),
        "record_id": headers["warc-record-id"],
        "url": headers["warc-target-uri"],
        "page_id": page_id and int(page_id),
        "record_type": headers["warc-type"],
    }
    if capture["record_type"] == "revisit":
        header_digest = headers.get("warc-payload-digest", "").rpartition(":")[2]
        response_id = headers.get("warc-refers-to")
        return capture | {
            "payload_digest": header_digest,
            "refers_to_record": response_id,
        }
    payload = record.payload
    return capture | {
        "payload_digest": payload_digest(payload),
        "payload_bytes": len(payload),
    }


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    input_batches = list(batches)
    if not input_batches:
        return
    entries = pa.concat_batches(input_batches)
    keys = list(
        zip(*(entries[column].to_pylist() for column in SORT_KEY), range(len(entries)))
    )
    file_ids = entries["file"].dictionary_encode().indices
    starts = sorted(
        {
            *find_run_starts(file_ids.to_numpy()),
            *find_run_starts(entries["run"].to_numpy()),
        }
    )
    runs = [keys[start:end] for start, end in pairwise([*starts, len(keys)])]
    yield entries.select(CAPTURE_SCHEMA.names).take(
        [key[-1] for key in merge_runs(runs)]
    )


def resolve_revisits(index_df: DataFrame) -> DataFrame:
    """Add each capture's payload location as ``payload_file`` and ``payload_offset``.

    Revisits also get the referenced response's ``payload_bytes``, and its page id as ``refers_to``.
    All four columns are null if no indexed response matches the revisit on record id and digest.
    """
    is_revisit = F.col("record_type") == "revisit"
    join_keys = ["refers_to_record", "payload_digest"]
    location_cols = {"payload_file": F.col("file"), "payload_offset": F.col("offset")}
    responses_df = index_df.where(~is_revisit).withColumns(location_cols)
    target_struct = F.struct(
        *location_cols, "payload_bytes", F.col("page_id").alias("refers_to")
    )
    targets_df = (
        responses_df.groupBy(
            F.col("record_id").alias("refers_to_record"), "payload_digest"
        )
        .agg(F.min(target_struct).alias("target"))
        .select(*join_keys, "target.*")
    )
    revisits_df = lookup_join(
        index_df.where(is_revisit).drop("payload_bytes"), targets_df, join_keys, "left"
    )
    return responses_df.unionByName(revisits_df, allowMissingColumns=True)


def get_capture_history(index_df: DataFrame, url: str) -> DataFrame:
    """Return a URL's captures, oldest first. The index is sorted, so the scan skips most data."""
    return index_df.where(F.col("url_key") == url_key(url)).orderBy(*SORT_KEY)
