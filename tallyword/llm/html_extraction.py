"""Extract the main text of web pages by diffing each against the nearest URL on the same host.

Pages are range-partitioned by host and path into partitions of roughly equal size, so a very large
host is spread across many tasks. Partitions overlap by a few pages, so each page has the same
neighbours regardless of partitioning. The HTML is shuffled once, and each task holds only a few
pages in memory at a time.
"""

import os
from bisect import bisect_left, bisect_right
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyword.llm.page_differences import strip_boilerplate, find_shared_lines
from tallyword.llm.page_lines import Page, parse_page
from tallyword.llm.tasks import (
    SLICE_BYTES,
    Columns,
    iter_rows,
    map_batches,
    shuffle_partitions,
    text_or_empty,
)

# Number of candidate partner pages on each side, since the nearest ones may be duplicates.
NEIGHBOUR_WINDOW = 3

# Captures the host, path and remainder of a URL, skipping the scheme and any user info.
_URL_PATTERN = r"(?s)^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:\s]*)[^/?#]*([^?#]*)(.*)"

_OUTPUT_SCHEMA = {
    "page_id": "bigint",
    "url": "string",
    "text": "string",
    "partner_id": "bigint",
    "n_shared_lines": "bigint",
}


class _PageRecord(NamedTuple):
    key: str
    is_own: bool
    page_id: int | None
    url: str | None
    page: Page


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text from a DataFrame with `page_id`, `url` and `html` columns.

    Returns `page_id`, `url`, `text`, `n_chars`, `partner_id` and `n_shared_lines`. `text` is the
    article's blocks joined by blank lines. `partner_id` identifies the page it was diffed against,
    and `n_shared_lines` is the length of their longest common subsequence of lines.

    Null or empty HTML yields empty text, and long pages are not truncated. A page with no usable
    URL, or whose same-host neighbours are duplicates or share no lines, has no partner and is
    cleaned using its markup alone. Ties on URL are broken by id. Every row is returned, including
    duplicates and null ids. Other columns are ignored, and empty input returns no rows.
    """
    host, path, suffix = (
        F.regexp_extract(text_or_empty("url"), _URL_PATTERN, group)
        for group in (1, 2, 3)
    )
    keyed = pages.select(
        F.concat_ws(" ", F.lower(host), path, suffix, "page_id").alias("key"),
        F.col("page_id").cast("bigint"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        text_or_empty("html"),
    )
    ordered = _range_partition_with_overlap(keyed).sortWithinPartitions(
        "key", "url", F.xxhash64("html")
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in _OUTPUT_SCHEMA.items())
    texts = map_batches(
        ordered.select("key", "is_own", "page_id", "url", "html"), _extract, schema
    )
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return texts.select(
        "page_id", "url", "text", n_chars, "partner_id", "n_shared_lines"
    )


def _range_partition_with_overlap(df: DataFrame) -> DataFrame:
    """Range-partition by `key`, with an overlap of `NEIGHBOUR_WINDOW` keys on each side.

    Replicated overlap rows have `is_own` set to false. Only each partition's boundary keys are
    collected to the driver.
    """
    keys = df.select("key").distinct().repartitionByRange(shuffle_partitions(df), "key")
    boundaries_df = map_batches(
        keys.sortWithinPartitions("key"), _end_keys, "keys array<string>"
    )
    ranges = sorted(row["keys"] for row in boundaries_df.collect()) or [[""]]
    boundaries = list(chain.from_iterable(ranges))
    start_keys = [r[0] for r in ranges]
    lower_bounds = [
        boundaries[max(bisect_left(boundaries, r[0]) - NEIGHBOUR_WINDOW, 0)]
        for r in ranges
    ]
    upper_bounds = [
        boundaries[
            min(bisect_left(boundaries, r[-1]) + NEIGHBOUR_WINDOW, len(boundaries) - 1)
        ]
        for r in ranges
    ]

    @F.arrow_udf("array<struct<number: int, is_own: boolean>>")
    def assign_partitions(keys: pa.Array) -> pa.Array:
        def find_partitions(key: str) -> list[tuple[int, bool]]:
            owner_id = bisect_right(start_keys, key, 1) - 1
            partition_ids = range(
                bisect_left(upper_bounds, key, 0, owner_id),
                bisect_right(lower_bounds, key, owner_id + 1),
            )
            return [
                (partition_id, partition_id == owner_id)
                for partition_id in partition_ids
            ]

        element_type = pa.struct({"number": pa.int32(), "is_own": pa.bool_()})
        return pa.array(map(find_partitions, keys.to_pylist()), pa.list_(element_type))

    assigned = df.select("*", F.inline_outer(assign_partitions("key")))
    return assigned.repartitionById(len(ranges), "number")


def _end_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    first_keys, last_keys = [], []
    for batch in batches:
        first_keys += batch["key"][: NEIGHBOUR_WINDOW - len(first_keys)].to_pylist()
        last_keys = (last_keys + batch["key"][-NEIGHBOUR_WINDOW:].to_pylist())[
            -NEIGHBOUR_WINDOW:
        ]
    if first_keys:
        yield {"keys": [sorted({*first_keys, *last_keys})]}


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    records = (
        _PageRecord(*values, parse_page(html)) for *values, html in iter_rows(batches)
    )
    rows, buffered_size = [], 0
    for record, neighbours in _iter_with_neighbours(records):
        partner_id, shared_lines = _find_template_partner(record, neighbours)
        text = strip_boilerplate(record.page, shared_lines)
        rows.append((record.page_id, record.url, text, partner_id, len(shared_lines)))
        buffered_size += len(text) + len(record.key)
        if buffered_size >= SLICE_BYTES:
            yield dict(zip(_OUTPUT_SCHEMA, zip(*rows)))
            rows, buffered_size = [], 0
    if rows:
        yield dict(zip(_OUTPUT_SCHEMA, zip(*rows)))


def _iter_with_neighbours(
    records: Iterable[_PageRecord],
) -> Iterator[tuple[_PageRecord, list[_PageRecord]]]:
    """Yield each page the partition owns with its sliding-window neighbours, nearest first."""
    window = deque([None] * (2 * NEIGHBOUR_WINDOW + 1), 2 * NEIGHBOUR_WINDOW + 1)
    neighbour_indices = [
        NEIGHBOUR_WINDOW + sign * step
        for step in range(1, NEIGHBOUR_WINDOW + 1)
        for sign in (-1, 1)
    ]
    for record in chain(records, [None] * NEIGHBOUR_WINDOW):
        window.append(record)
        if window[NEIGHBOUR_WINDOW] and window[NEIGHBOUR_WINDOW].is_own:
            yield window[NEIGHBOUR_WINDOW], [
                window[i] for i in neighbour_indices if window[i]
            ]


def _find_template_partner(
    record: _PageRecord, neighbours: Sequence[_PageRecord]
) -> tuple[int | None, set[int]]:
    """Return the id of the page to diff against and the lines shared with it.

    Among same-host neighbours that share a line but are not duplicates, the one with the longest
    common path prefix is selected.
    """

    def common_prefix_length(other: _PageRecord) -> int:
        return len(os.path.commonprefix([record.key, other.key]))

    host_length = record.key.index(" ")
    for candidate in sorted(neighbours, key=common_prefix_length, reverse=True):
        is_same_host = 0 < host_length < common_prefix_length(candidate)
        if is_same_host and (
            shared_lines := find_shared_lines(record.page, candidate.page)
        ):
            return candidate.page_id, shared_lines
    return None, set()
