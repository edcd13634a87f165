"""Bound the number of directories in a table so that commit cost does not grow over time."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

from tallyhouse.warehouse.snapshots import Part

MAX_PARTS_PER_PARTITION = 16
TARGET_FILE_BYTES = 128 * 1024**2


class CompactionResult(NamedTuple):
    """A table's file count before and after compaction."""

    files_before: int
    files_after: int


def select_parts_to_compact(
    parts: Sequence[Part], get_size: Callable[[Part], int]
) -> list[Part]:
    """Select the parts that the next write must compact to keep each partition within its limit.

    In a full partition, select the two smallest parts, then each subsequent part that is no larger
    than the total selected so far. Each rewrite therefore moves a row into a part of about twice
    the size, and large old parts are left untouched.
    """
    parts_by_partition = defaultdict(list)
    for part in parts:
        parts_by_partition[part.value].append(part)
    selected = []
    for partition_parts in parts_by_partition.values():
        if len(partition_parts) >= MAX_PARTS_PER_PARTITION:
            min_parts = len(partition_parts) - MAX_PARTS_PER_PARTITION + 2
            merged_size = 0
            for index, (size, part) in enumerate(
                sorted(zip(map(get_size, partition_parts), partition_parts))
            ):
                if index < min_parts or size <= merged_size:
                    selected.append(part)
                    merged_size += size
    return selected
