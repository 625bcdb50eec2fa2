"""Scoring transactions with the two screening rules.

Rules, per user, taking rows in order and starting from the user's anchor
(the last legitimate transaction, or none):

* **high value**: amount strictly above ``threshold`` (null and NaN never fire);
* **impossible location**: the anchor's location is non-null and non-empty,
  the row's location differs from it (exact text; a null location differs),
  and row time minus anchor time is at most ``within`` (signed, so a row older
  than its anchor is always within).

A row is ``FRAUD`` when either rule fires, else ``NORMAL``; only ``NORMAL``
rows become the new anchor.  Each verdict therefore depends on earlier
verdicts and no window function (``lag``) can express the rule.

How it runs at scale
--------------------
The fold is sequential per user, but a hot user may hold a large share of all
rows, so grouping by user would put that share into one task.  Instead the
rows are **range-partitioned** on ``(user_id, order keys)`` into chunks of
similar size, which splits a hot user across many of them.  Then

1. every chunk states, in parallel, with which anchor it would end for any
   anchor it might begin with (:class:`Outcomes`, a small table, as most ways
   through a chunk soon join);
2. the driver follows these tables from chunk to chunk, so it knows every
   chunk's first anchor, without further jobs however long a user's chain is;
3. every chunk is folded once, in parallel, batch by batch in Arrow.  Only the
   columns of the rule are turned into Python values.
"""

from __future__ import annotations

import pickle
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysift.functions.rules import FRAUD, HIGH_VALUE_THRESHOLD, LOCATION_WINDOW, NORMAL
from paysift.functions.timeparts import duration_us
from paysift.session import checkpoint_root, use_utc

LONG_MIN = -(1 << 63)
_ORDER = ["_o0", "_o1", "_o2"]
_RULE_COLUMNS = ["_g", "user_id", "_t", "_hv", "_w", "location", "_mark", "_o0"]


class Anchor(NamedTuple):
    """Location and time of a user's last legitimate transaction."""

    location: str | None
    us: int


class Judge:
    """Applies the rules to rows in the order of their user and their time.

    ``anchor`` is that of the current user.  With ``idle_us`` it is forgotten
    before a row whose clock is more than that after the user's previous one.
    With ``every_row`` each row becomes the anchor whatever its verdict.
    """

    def __init__(self, anchor: Anchor | None = None, key: object = None, seen: int | None = None,
                 idle_us: int | None = None, every_row: bool = False) -> None:
        self.anchor, self.key, self.seen = anchor, key, seen
        self.idle_us, self.every_row = idle_us, every_row

    def rows(self, keys: Sequence, times: Sequence[int], high: Sequence[bool], within: Sequence[int],
             places: Sequence[str | None], marks: Sequence[bool], clocks: Sequence[int]) -> tuple[list[bool], list[Anchor | None]]:
        """For each row, whether the location rule fires and the anchor it was
        compared with.  ``marks`` are saved anchors, which are only taken over."""
        anchor, current, seen, idle, every_row = self.anchor, self.key, self.seen, self.idle_us, self.every_row
        fired, anchors = [], []
        for key, t, hv, w, place, mark, clock in zip(keys, times, high, within, places, marks, clocks):
            if key != current:
                current, anchor, seen = key, None, None
            if idle is not None:
                if seen is not None and clock - seen > idle:
                    anchor = None
                seen = None if mark else clock
            anchors.append(anchor)
            rule = not mark and anchor is not None and bool(anchor[0]) and place != anchor[0] and t - anchor[1] <= w
            fired.append(rule)
            if every_row or not (hv or rule):
                anchor = Anchor(place, t)
        self.anchor, self.key, self.seen = anchor, current, seen
        return fired, anchors


class Outcomes:
    """With which anchor a run of one user's rows ends, for any it begins with.

    Only rows that no high amount rejects can become the anchor.  One does so if
    it is ``free`` (no anchor is left by then), if its location is the anchor's,
    or if it comes later than ``within`` after it.  Walking backwards, each row
    knows the next one that would replace it, hence the last.  What remains is
    the first row of each location and the rows later than all before them.
    """

    def __init__(self, times: list[int], places: list[str | None], free: list[bool], within: int, lost: bool) -> None:
        self.within, self.lost = within, lost
        self.first: dict[str | None, int] = {}
        self.late: list[int] = []        # negated times of the late rows, the last one first
        self.late_rows: list[int] = []
        self.free: int | None = None
        last = list(range(len(times)))
        for row in range(len(times) - 1, -1, -1):
            after = self._next(places[row], times[row], row + 1 if row + 1 < len(times) else None)
            if after is not None:
                last[row] = last[after]
            if free[row]:
                self.first, self.late, self.late_rows, self.free = {}, [], [], row
            self.first[places[row]] = row
            while self.late and -self.late[-1] <= times[row]:
                self.late.pop()
                self.late_rows.pop()
            self.late.append(-times[row])
            self.late_rows.append(row)
        self._shorten(last)
        kept = {0, self.free, *self.first.values(), *self.late_rows} - {None} if times else set()
        self.last = {row: Anchor(places[last[row]], times[last[row]]) for row in kept}

    def _shorten(self, last: list[int]) -> None:
        """Of late rows with the same outcome, one after the other, only the
        first matters, unless a location has its first row between them."""
        firsts = sorted(self.first.values())
        late, rows = [], []
        for t, row in zip(reversed(self.late), reversed(self.late_rows)):
            if rows and last[rows[-1]] == last[row] and bisect_left(firsts, rows[-1] + 1) == bisect_left(firsts, row):
                late[-1] = t
            else:
                late.append(t)
                rows.append(row)
        self.late, self.late_rows = late[::-1], rows[::-1]

    def _next(self, place: str | None, us: int, following: int | None) -> int | None:
        """The first row that replaces this anchor."""
        if not place:
            return following
        late = bisect_left(self.late, -(us + self.within)) - 1
        rows = [self.free, self.first.get(place), self.late_rows[late] if late >= 0 else None]
        return min((row for row in rows if row is not None), default=None)

    def after(self, anchor: Anchor | None) -> Anchor | None:
        """The anchor at the end of the run."""
        if self.lost:
            return None
        start = 0 if self.last else None
        row = start if anchor is None else self._next(anchor.location, anchor.us, start)
        return anchor if row is None else self.last[row]


class Chunk(NamedTuple):
    """What the driver needs to know of a chunk.  ``outcomes`` are those of its
    last run of one user, which is also the first one where ``single``."""

    number: int
    first: tuple[int, int]
    last: tuple[int, int]
    first_clock: int
    last_clock: int | None
    outcomes: Outcomes
    single: bool


def run_outcomes(rows: pa.Table, idle_us: int | None, every_row: bool) -> Outcomes:
    """The outcomes of one user's rows."""
    times, high, marks, clocks = (rows.column(c).to_numpy() for c in ("_t", "_hv", "_mark", "_o0"))
    lost = np.zeros(len(times), bool)
    if idle_us is not None:
        lost[1:] = ~marks[:-1] & (clocks[1:] - np.where(marks[:-1], 0, clocks[:-1]) > idle_us)
    may = np.flatnonzero(~high | every_row)
    # An anchor may also be lost at a rejected row between two others.
    gone = np.cumsum(lost)
    before = np.append(0, gone[may[:-1]]) if len(may) else gone[:0]
    free = marks[may] | (gone[may] > before) | every_row
    at_end = bool(gone[-1] > (gone[may[-1]] if len(may) else 0))
    return Outcomes(times[may].tolist(), rows.column("location").take(pa.array(may)).to_pylist(), free.tolist(),
                    int(rows.column("_w")[0].as_py()), at_end)


def _describe(idle_us: int | None, every_row: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, run, single, number = None, [], True, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            groups, users = batch.column("_g").to_numpy(), batch.column("user_id").to_numpy()
            if first is None:
                first, number = (int(groups[0]), int(users[0]), batch.column("_o0")[0].as_py()), batch.column("_chunk")[0].as_py()
                last = first[:2]
            if (int(groups[0]), int(users[0])) != last:
                run, single = [], False
            # Only the rows of the last user so far are held.
            changes = np.flatnonzero((groups[1:] != groups[:-1]) | (users[1:] != users[:-1]))
            if len(changes):
                run, single = [], False
                batch = batch.slice(int(changes[-1]) + 1)
            run.append(batch)
            last = int(groups[-1]), int(users[-1])
        if first is not None:
            rows = pa.Table.from_batches(run)
            clock = None if rows.column("_mark")[-1].as_py() else rows.column("_o0")[-1].as_py()
            chunk = Chunk(number, first[:2], last, first[2], clock, run_outcomes(rows, idle_us, every_row), single)
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(chunk)], pa.binary())], names=["chunk"])
    return describe


def first_anchors(chunks: list[Chunk], idle_us: int | None) -> dict[int, tuple[Anchor | None, tuple[int, int], int | None]]:
    """For each chunk that goes on with a user: their anchor, the user, and the
    clock of their row before it."""
    entries, before, anchor = {}, None, None
    for chunk in sorted(chunks, key=lambda c: c.number):
        entry = None
        if before is not None and before.last == chunk.first:
            entries[chunk.number] = anchor, chunk.first, before.last_clock
            idle = idle_us is not None and before.last_clock is not None and chunk.first_clock - before.last_clock > idle_us
            entry = None if idle else anchor
        anchor = chunk.outcomes.after(entry if chunk.single else None)
        before = chunk
    return entries


def _judge(entries: dict, columns: list[str], idle_us: int | None,
           every_row: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if judge is None:
                judge = Judge(*entries.get(batch.column("_chunk")[0].as_py(), ()), idle_us=idle_us, every_row=every_row)
            groups, users, times, high, within, places, marks, clocks = (
                batch.column(c).to_pylist() for c in ("_g", "user_id", "_t", "_hv", "_w", "location", "_mark", "_o0"))
            fired, anchors = judge.rows(list(zip(groups, users)), times, high, within, places, marks, clocks)
            flags = [FRAUD if hv or rule else NORMAL for hv, rule in zip(high, fired)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(fired, pa.bool_()), pa.array(flags, pa.string()),
                 pa.array([a and a[0] for a in anchors], pa.string()), pa.array([a and a[1] for a in anchors], pa.int64())],
                names=[*columns, "is_impossible_location", "fraud_flag", "anchor_location", "_anchor_us"])
    return judge


def _as_long(c: Column, dtype: T.DataType | None) -> Column:
    return F.unix_micros(c.cast("timestamp")) if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)) else c.cast("long")


def _in_chunks(rows: DataFrame, chunks: int) -> DataFrame:
    """Sort rows into chunks that stay as they are for every later reader."""
    keys = ["_g", "user_id", *_ORDER]
    # Spark samples the keys first; caching spares it from preparing the rows
    # twice.  Rows that can't be scored leave only afterwards, so that this
    # filter isn't pushed into an expensive decoding.
    held = rows.persist()
    chunked = (held.where(F.col("user_id").isNotNull() & F.col("_t").isNotNull())
               .repartitionByRange(chunks, *keys).sortWithinPartitions(*keys)
               .withColumn("_chunk", F.spark_partition_id()).checkpoint())
    held.unpersist()
    return chunked


def score(rows: DataFrame, threshold=HIGH_VALUE_THRESHOLD, within=LOCATION_WINDOW,
          order: Sequence[str] = ("timestamp", "txn_id"), anchors: DataFrame | None = None,
          group: str | None = None, every_row: bool = False, idle=None,
          chunks: int | None = None) -> DataFrame:
    """Score transactions; one output row per input row with a user and time.

    ``rows`` needs ``user_id``, ``timestamp``, ``amount`` and ``location``,
    plus the ``order`` columns (up to three, timestamps or integers) that fix
    each user's processing order; every other column passes through
    unchanged.  Rows without a user or an event time cannot be scored and
    are left out.

    * ``threshold`` (number or column) and ``within`` (duration text, seconds,
      or a column of microseconds that is the same in all of a ``group``)
      parameterise the two rules;
    * ``anchors`` (``user_id, prev_location, prev_time``) gives saved starting
      state; an anchor is used only when its time and location are non-null
      and the location non-empty;
    * ``group`` names an integer column that splits the input into
      independent scorings (for example one per parameter setting), each
      with its own per-user state;
    * ``every_row`` moves the anchor on every row instead of on NORMAL rows;
    * ``idle`` (duration) forgets a user's anchor before a row that comes more
      than that after the user's previous row, by the first ``order`` column,
      which must be a timestamp.

    Adds ``is_high_value``, ``is_impossible_location``, ``fraud_flag`` and the
    anchor each row was judged against (``anchor_location``, ``anchor_time``;
    null when there was none).
    """
    spark = use_utc(rows.sparkSession)
    checkpoint_root(spark)
    types = {f.name: f.dataType for f in rows.schema.fields}
    limit = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    keys = [_as_long(F.col(o), types[o]) for o in order] + [F.lit(0).cast("long")] * (len(_ORDER) - len(order))
    prepared = rows.withColumns({
        "user_id": F.col("user_id").cast("long"),
        "_g": (F.col(group) if group else F.lit(0)).cast("long"),
        "_t": F.unix_micros("timestamp"),
        "_hv": F.coalesce((F.col("amount") > limit) & ~F.isnan("amount"), F.lit(False)),
        "_w": within.cast("long") if isinstance(within, Column) else F.lit(duration_us(within)).cast("long"),
        "_mark": F.lit(False), **dict(zip(_ORDER, keys))})

    if anchors is not None:
        first = dict.fromkeys(_ORDER, F.lit(LONG_MIN))
        marks = anchors.select(
            F.lit(0).cast("long").alias("_g"), F.col("user_id").cast("long").alias("user_id"),
            F.col("prev_location").alias("location"), F.unix_micros("prev_time").alias("_t"), F.lit(False).alias("_hv"),
            F.lit(0 if isinstance(within, Column) else duration_us(within)).cast("long").alias("_w"),
            F.lit(True).alias("_mark"), *[value.alias(name) for name, value in first.items()],
        ).where("user_id IS NOT NULL AND _t IS NOT NULL AND location <> ''")
        prepared = prepared.unionByName(marks, allowMissingColumns=True)

    idle_us = None if idle is None else duration_us(idle)
    sorted_rows = _in_chunks(prepared, int(chunks or spark.conf.get("spark.sql.shuffle.partitions")))
    described = sorted_rows.select("_chunk", *_RULE_COLUMNS).mapInArrow(_describe(idle_us, every_row), "chunk binary")
    entries = first_anchors([pickle.loads(r.chunk) for r in described.collect()], idle_us)

    columns = [*rows.columns, "_hv", "_mark"]
    results = [T.StructField("is_impossible_location", T.BooleanType()), T.StructField("fraud_flag", T.StringType()),
               T.StructField("anchor_location", T.StringType()), T.StructField("_anchor_us", T.LongType())]
    schema = T.StructType([T.StructField(c, sorted_rows.schema[c].dataType) for c in columns] + results)
    return (sorted_rows.mapInArrow(_judge(entries, columns, idle_us, every_row), schema).where("NOT _mark")
            .select(*rows.columns, F.col("_hv").alias("is_high_value"), "is_impossible_location", "fraud_flag",
                    "anchor_location", F.timestamp_micros("_anchor_us").alias("anchor_time")))
