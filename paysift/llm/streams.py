"""Words of texts in parts of bounded size, and rankings of bounded groups.

A text may be far longer than a task's memory allows once it is cut into
words.  Operators that look at words therefore see it in parts that end between
two words, and carry over what reaches across.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART_BYTES = 1 << 20
# Each ranked group is first ranked in so many slices.
SLICES = 64


def byte_table(separators: bytes, to: int = 0x20) -> bytes:
    """For ``bytes.translate``: A-Z in lower case, ``separators`` as ``to``."""
    table = bytearray(bytes(range(256)).lower())
    for byte in separators:
        table[byte] = to
    return bytes(table)


def text_parts(data: np.ndarray, separators: bytes, limit: int = PART_BYTES) -> Iterator[bytes]:
    """Cut a text into parts of about ``limit`` bytes, each but the last ending
    before one of ``separators``.  A word longer than that stays whole."""
    between = np.zeros(256, bool)
    between[list(separators)] = True
    start = 0
    while len(data) - start > limit:
        end = start + limit
        while end < len(data):
            found = np.flatnonzero(between[data[end:end + 4096]])
            if len(found):
                end += int(found[0])
                break
            end += 4096
        yield data[start:end].tobytes()
        start = min(end, len(data))
    yield data[start:].tobytes()


def first_rows(rows: DataFrame, groups: list[str], order: list[Column], limit: int, spread: Column) -> DataFrame:
    """The first ``limit`` rows of each group, numbered from 1 in ``rank``.

    Slices of a group are ranked by themselves, so that no task has to sort all
    of a large one; ``spread`` says how to deal its rows to them."""
    sliced = rows.withColumn("__slice", F.pmod(F.xxhash64(spread), F.lit(SLICES)))
    best = sliced.withColumn("rank", F.row_number().over(Window.partitionBy(*groups, "__slice").orderBy(*order))) \
        .where(F.col("rank") <= limit).drop("__slice", "rank")
    return best.withColumn("rank", F.row_number().over(Window.partitionBy(*groups).orderBy(*order))) \
        .where(F.col("rank") <= limit)
