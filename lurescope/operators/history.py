"""Per-employee event history: exponential averages of past outcomes and counts.

For an employee's events ordered by (sent_at, event_id), and a flag f
(clicked, reported, no action), the past average at the k-th event is

    e_1 = 0,  e_2 = f_1,  e_k = a * f_(k-1) + (1 - a) * e_(k-1),  a = 2 / (span + 1)

so only earlier events count, and every earlier event counts however long the
history.  ``past_events`` is the number of earlier events.

A ``Window.partitionBy(employee)`` would put all events of a hot mailbox into
one task.  Instead this is a parallel segmented scan:

1. Range-partition by (employee, sent_at, event_id) and sort within
   partitions.  The range bounds split a hot employee across many tasks.
2. Each partition runs the recurrence vectorised with numpy, assuming every
   employee run in it starts that employee's history.
3. Only the first run of a partition can continue an employee from earlier
   partitions.  Each partition reports its first and last run (length, first
   flags, final state): at most two rows per partition.  Folding those per
   employee gives the carry-in state and event offset of every continued run.
4. The carries (bounded by twice the partition count) are broadcast and the
   affected rows are corrected in closed form.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurescope.session import ensure_checkpoint_dir, write_and_read
from pyspark.sql import types as T

DEFAULT_SPAN = 3
FLAG_COLUMNS = ("past_click_ema", "past_report_ema", "past_no_action_ema")
_OUTCOME_OF_FLAG = (1, 2, 0)

# One output for both kinds of scan record: event rows (_kind 0) and the
# first/last run summaries of a partition (_kind 1, _j holding the run length).
_SCAN_SCHEMA = T.StructType(
    [
        T.StructField("_kind", T.IntegerType()),
        T.StructField("event_id", T.LongType()),
        T.StructField("_key", T.StringType()),
        T.StructField("_pid", T.IntegerType()),
        T.StructField("_j", T.LongType()),
        *[T.StructField(f"_e{i}", T.DoubleType()) for i in range(3)],
        *[T.StructField(f"_f{i}", T.DoubleType()) for i in range(3)],
        *[T.StructField(f"_z{i}", T.DoubleType()) for i in range(3)],
    ]
)
_SCAN_COLUMNS = [f.name for f in _SCAN_SCHEMA.fields]
_CARRY_SCHEMA = T.StructType(
    [
        T.StructField("_key", T.StringType()),
        T.StructField("_pid", T.IntegerType()),
        T.StructField("_offset", T.LongType()),
        *[T.StructField(f"_cy{i}", T.DoubleType()) for i in range(3)],
        *[T.StructField(f"_cf{i}", T.DoubleType()) for i in range(3)],
    ]
)


def _block_size(decay: float) -> int:
    """Largest block whose scaled partial sums stay far from double overflow."""
    if decay <= 0.0:
        return 1
    if decay >= 1.0:
        return 4096
    return max(1, min(4096, int(150.0 / -math.log10(decay))))


def _recurrence(f: np.ndarray, z0: np.ndarray, a: float, d: float) -> np.ndarray:
    """z_i = a * f_i + d * z_(i-1) for all rows (columns independent), starting from z0."""
    n = f.shape[0]
    out = np.empty_like(f)
    z_prev = z0.astype(float).copy()
    bs = _block_size(d)
    for b0 in range(0, n, bs):
        blk = f[b0:b0 + bs]
        t = np.arange(blk.shape[0], dtype=float)[:, None]
        if d == 0.0:
            vals = a * blk
        else:
            scaled = np.cumsum(blk * d ** (-t), axis=0)
            vals = a * (d ** t) * scaled + (d ** (t + 1)) * z_prev
        out[b0:b0 + bs] = vals
        z_prev = vals[-1]
    return out


class _PartitionScan:
    """Scan state carried across the Arrow batches of one sorted partition."""

    def __init__(self, a: float, d: float):
        self.a, self.d = a, d
        self.key = None
        self.j = 0
        self.z = np.zeros(3)
        self.f1 = np.zeros(3)
        self.first_run = True
        self.head = None

    def batch(self, keys: np.ndarray, flags: np.ndarray):
        """Returns (j, e_comp) per row; records the head-run summary when it ends."""
        n = len(keys)
        a, d = self.a, self.d
        prev = np.empty(n, dtype=object)
        prev[0] = self.key
        prev[1:] = keys[:-1]
        new_run = keys != prev
        if self.key is None:
            new_run[0] = True
        idx = np.arange(n)
        start = np.maximum.accumulate(np.where(new_run, idx, -1))
        continuing = start < 0
        j = np.where(continuing, self.j + idx + 1, idx - start + 1).astype(np.int64)

        z_all = _recurrence(flags, self.z if not new_run[0] else np.zeros(3), a, d)
        # reset at run starts inside the batch: remove the leaked state of the previous run
        z_true = z_all.copy()
        starts = np.nonzero(new_run)[0]
        starts = starts[starts > 0]
        if len(starts):
            run_start = np.where(continuing, -1, start)
            has_leak = run_start > 0
            leak = np.zeros_like(z_all)
            src = z_all[np.where(has_leak, run_start - 1, 0)]
            power = np.where(has_leak, idx - run_start + 1, 0).astype(float)[:, None]
            leak[has_leak] = (src * d ** power)[has_leak]
            z_true = z_all - leak
        # first flags of each row's run
        f1_rows = np.where(continuing[:, None], self.f1[None, :], flags[np.where(continuing, 0, start)])
        z_prev = np.vstack([self.z[None, :] if not new_run[0] else np.zeros((1, 3)), z_true[:-1]])
        z_prev[new_run] = 0.0
        e = np.where((j == 1)[:, None], 0.0, (d ** (j - 1).astype(float))[:, None] * f1_rows + z_prev)

        # head-run summary: the run that opens the partition ends where the next run starts
        if self.first_run:
            later = np.nonzero(new_run[1:])[0] + 1 if self.key is None else np.nonzero(new_run)[0]
            if len(later):
                s = later[0]
                if s == 0:
                    self.head = (self.key, self.j, self.f1.copy(), self.z.copy())
                else:
                    self.head = (keys[s - 1], int(j[s - 1]), f1_rows[s - 1].copy(), z_true[s - 1].copy())
                self.first_run = False
        self.key = keys[-1]
        self.j = int(j[-1])
        self.z = z_true[-1].copy()
        self.f1 = f1_rows[-1].copy()
        return j, e

    def summaries(self, pid: int):
        out = []
        if self.key is None:
            return out
        tail = (self.key, self.j, self.f1, self.z)
        head = self.head if self.head is not None else tail
        for key, length, f1, z in ([head, tail] if self.head is not None else [tail]):
            out.append((key, pid, length, *map(float, f1), *map(float, z)))
        return out


def _scan_fn(a: float, d: float):
    def run(batches):
        ctx = TaskContext.get()
        pid = ctx.partitionId() if ctx is not None else 0
        scan = _PartitionScan(a, d)
        for pdf in batches:
            if pdf.empty:
                continue
            keys = pdf["_key"].to_numpy(dtype=object)
            flags = pdf[["_f0", "_f1", "_f2"]].to_numpy(dtype=float)
            j, e = scan.batch(keys, flags)
            n = len(keys)
            nan = np.full(n, np.nan)
            yield pd.DataFrame(
                {"_kind": np.zeros(n, dtype=np.int32), "event_id": pdf["event_id"].to_numpy(), "_key": keys,
                 "_pid": np.full(n, pid, dtype=np.int32), "_j": j, "_e0": e[:, 0], "_e1": e[:, 1], "_e2": e[:, 2],
                 "_f0": nan, "_f1": nan, "_f2": nan, "_z0": nan, "_z1": nan, "_z2": nan}
            )
        rows = scan.summaries(pid)
        if rows:
            summ = pd.DataFrame(rows, columns=["_key", "_pid", "_j", "_f0", "_f1", "_f2", "_z0", "_z1", "_z2"])
            summ["_kind"] = np.int32(1)
            summ["event_id"] = None
            for c in ("_e0", "_e1", "_e2"):
                summ[c] = np.nan
            summ["_pid"] = summ["_pid"].astype(np.int32)
            yield summ[_SCAN_COLUMNS]

    return run


def _carry_fn(d: float):
    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.drop_duplicates(subset=["_pid"]).sort_values("_pid")
        if len(pdf) < 2:
            return pd.DataFrame(columns=[f.name for f in _CARRY_SCHEMA.fields])
        rows = []
        first = pdf.iloc[0]
        y = np.array([first["_f0"], first["_f1"], first["_f2"]], dtype=float)
        offset = 0
        for i, r in enumerate(pdf.to_dict("records")):
            f1 = np.array([r["_f0"], r["_f1"], r["_f2"]], dtype=float)
            z = np.array([r["_z0"], r["_z1"], r["_z2"]], dtype=float)
            if i > 0:
                rows.append((r["_key"], int(r["_pid"]), offset, *map(float, y), *map(float, f1)))
            else:
                y = f1.copy()
            y = (d ** r["_j"]) * y + z
            offset += int(r["_j"])
        return pd.DataFrame(rows, columns=[f.name for f in _CARRY_SCHEMA.fields])

    return fold


def history_features(events: DataFrame, key_col: str = "employee_key", outcome_col: str = "outcome",
                     span: int = DEFAULT_SPAN, partitions: int | None = None) -> DataFrame:
    """event_id with past_click_ema, past_report_ema, past_no_action_ema and past_events.

    One row per input event; events with a null key get zeros.
    """
    unkeyed = events.where(F.col(key_col).isNull()).select(
        "event_id", *[F.lit(0.0).alias(n) for n in FLAG_COLUMNS], F.lit(0).cast("long").alias("past_events")
    )
    return keyed_history(events, key_col, outcome_col, span, partitions).unionByName(unkeyed)


def keyed_history(events: DataFrame, key_col: str = "employee_key", outcome_col: str = "outcome",
                  span: int = DEFAULT_SPAN, partitions: int | None = None) -> DataFrame:
    """``history_features`` of the events that have a key."""
    a = 2.0 / (span + 1.0)
    d = 1.0 - a
    spark = events.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    o = F.col(outcome_col)
    keyed = events.where(F.col(key_col).isNotNull()).select(
        "event_id",
        F.col(key_col).alias("_key"),
        "sent_at",
        *[F.when(o == v, 1.0).otherwise(0.0).alias(f"_f{i}") for i, v in enumerate(_OUTCOME_OF_FLAG)],
    )
    ranged = keyed.repartitionByRange(n_parts, "_key", "sent_at", "event_id").sortWithinPartitions(
        "_key", "sent_at", "event_id"
    )
    # rows and run summaries must come from the same range partitioning, so the
    # scan is materialised once in the shared checkpoint folder and read twice
    scan = write_and_read(ranged.mapInPandas(_scan_fn(a, d), _SCAN_SCHEMA), "history-scan")
    rows = scan.where(F.col("_kind") == 0).select("event_id", "_key", "_pid", "_j", "_e0", "_e1", "_e2")
    summaries = scan.where(F.col("_kind") == 1).select("_key", "_pid", "_j", "_f0", "_f1", "_f2", "_z0", "_z1", "_z2")
    carries = summaries.groupBy("_key").applyInPandas(_carry_fn(d), _CARRY_SCHEMA)
    # at most two summary rows per range partition, so the carry table is bounded by 2 * n_parts
    fixed = rows.join(F.broadcast(carries), ["_key", "_pid"], "left")
    j = F.col("_j")
    has_carry = F.col("_offset").isNotNull()
    decay = F.pow(F.lit(d), (j - 1).cast("double"))
    cols = {}
    for i, name in enumerate(FLAG_COLUMNS):
        corrected = F.when(j == 1, F.col(f"_cy{i}")).otherwise(
            F.col(f"_e{i}") + decay * (F.col(f"_cy{i}") - F.col(f"_cf{i}"))
        )
        cols[name] = F.when(has_carry, corrected).otherwise(F.col(f"_e{i}"))
    return fixed.select(
        "event_id", *[cols[n].alias(n) for n in FLAG_COLUMNS],
        (j - 1 + F.coalesce(F.col("_offset"), F.lit(0))).cast("long").alias("past_events"),
    )


def latest_per_key(events: DataFrame, key_col: str, value_cols: list[str]) -> DataFrame:
    """Each key's newest event by (sent_at, event_id): a skew-safe aggregation, not a window.

    ``max_by`` with partial aggregation reduces a hot key inside every map task.
    """
    order = F.struct("sent_at", "event_id")
    value = F.struct(*value_cols)
    return (
        events.where(F.col(key_col).isNotNull())
        .groupBy(key_col)
        .agg(F.max_by(value, order).alias("_v"))
        .select(key_col, "_v.*")
    )


def next_history(events: DataFrame, prior: DataFrame | None = None, span: int = DEFAULT_SPAN) -> DataFrame:
    """Per employee, the history that one more event would get, sent after all others.

    Returns ``employee_key``, ``past_events``, the three averages,
    ``last_event_id`` and ``last_sent_at``.  With ``prior``, an earlier result,
    ``events`` are only the ones after it and extend it.

    An event's weight falls with every later one, so only each employee's newest
    events are ranked; older ones together weigh less than 1e-20.  Spark applies
    that limit before the shuffle, so a mailbox with many events costs no more than others.
    """
    a = 2.0 / (span + 1.0)
    d = 1.0 - a
    tail = 1 if d <= 0 else math.ceil(-20 / math.log10(d)) + 1
    flags = [F.when(F.col("outcome") == code, 1.0).otherwise(0.0) for code in _OUTCOME_OF_FLAG]
    keyed = events.where(F.col("employee_key").isNotNull()).select(
        "employee_key", F.struct("sent_at", "event_id").alias("at"), *[f.alias(f"f{i}") for i, f in enumerate(flags)])
    newest = keyed.withColumn("place", F.expr("row_number() over (partition by employee_key order by at desc)")).where(F.col("place") <= tail)
    weight = F.lit(a) * F.pow(F.lit(d), F.col("place") - 1)
    sums = newest.groupBy("employee_key").agg(*[F.sum(weight * F.col(f"f{i}")).alias(f"sum{i}") for i in range(3)])
    whole = keyed.groupBy("employee_key").agg(F.count(F.lit(1)).alias("n"), F.max("at").alias("last"),
                                              *[F.min_by(f"f{i}", "at").alias(f"start{i}") for i in range(3)])
    found, before = whole.join(sums, "employee_key"), F.lit(0)
    starts = [F.col(f"start{i}") for i in range(3)]
    if prior is not None:
        found = found.join(prior.select("employee_key", F.col("past_events").alias("before"), *FLAG_COLUMNS), "employee_key", "left")
        starts, before = [F.coalesce(c, s) for c, s in zip(FLAG_COLUMNS, starts)], F.coalesce("before", F.lit(0))
    averages = [(F.pow(F.lit(d), "n") * s + F.col(f"sum{i}")).alias(c) for i, (s, c) in enumerate(zip(starts, FLAG_COLUMNS))]
    return found.select("employee_key", (before + F.col("n")).cast("long").alias("past_events"), *averages,
                        F.col("last.event_id").alias("last_event_id"), F.col("last.sent_at").alias("last_sent_at"))
