"""Sums over everybody below a leader, at any depth of the reporting lines.

Pairing each person with all their leaders would need as many rows as the square
of a long chain.  Instead everybody passes their sums up one level, then two
levels, four and so on.  After a few such steps each leader has the sums of the
whole organisation below, and the work doesn't depend on its shape.

Managers may report to each other in a loop.  Whoever leads to a loop then reports
to everybody in it.  So loops are found first and opened, and each of their members
gets the loop's whole sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurescope.functions.metrics import METRIC_COLUMNS, count_aggregates, with_rates
from lurescope.operators.follow_up import current_managers
from lurescope.session import write_and_read


def _jump(nodes: DataFrame, *carried: str) -> DataFrame:
    """``nodes`` with the ``up`` of their ``up``, and that node's ``carried`` columns under names that end in ``_up``."""
    above = nodes.select(F.col("node").alias("up"), F.col("up").alias("next"), *[F.col(c).alias(f"{c}_up") for c in carried])
    return nodes.join(above, "up", "left").drop("up").withColumnRenamed("next", "up")


def loops(lines: DataFrame) -> DataFrame:
    """``(node, loop)`` for everybody in a loop of ``lines`` (``node``, ``up``), named by its smallest node.

    Following ever more steps from every node, fewer and fewer are reached.
    When their number no longer falls, they are the loops.
    """
    state, before = lines, None
    while True:
        reached = state.agg(F.count_distinct("up")).first()[0]
        if reached in (0, before):
            break
        before = reached
        state = write_and_read(_jump(state.where("up is not null")), "reporting-steps")
    ring = lines.join(state.select(F.col("up").alias("node")).where("node is not null").distinct(), "node", "left_semi")
    ring, total = write_and_read(ring.withColumn("loop", F.col("node")), "reporting-loops"), None
    while (now := ring.agg(F.sum(F.xxhash64("node", "loop").cast("decimal(38,0)"))).first()[0]) != total:
        total = now
        ring = write_and_read(_jump(ring, "loop").withColumn("loop", F.least("loop", "loop_up")).drop("loop_up"), "reporting-loops")
    return ring.select("node", "loop")


def sums_below(people: DataFrame, columns: list[str]) -> DataFrame:
    """For every ``node`` of ``people`` the sums of ``columns`` over all nodes below it.

    ``people`` has one row per ``node``, its ``up`` or null, and the columns, never null.
    """
    people = write_and_read(people.withColumn("up", F.when(F.col("up") != F.col("node"), F.col("up"))), "people")
    ring = write_and_read(loops(people.select("node", "up")), "loops")
    own = [F.col(c).alias(f"own_{c}") for c in columns]
    state = people.join(ring, "node", "left").select("node", F.when(F.col("loop").isNull(), F.col("up")).alias("up"), "loop", *columns, *own)
    state = write_and_read(state, "organisation")
    while state.where("up is not null").limit(1).count():
        passed = state.where("up is not null").groupBy(F.col("up").alias("node")).agg(*[F.sum(c).alias(f"more_{c}") for c in columns])
        summed = _jump(state).join(passed, "node", "left")
        state = write_and_read(summed.select("node", "up", "loop", *[(F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in columns],
                                             *[f"own_{c}" for c in columns]), "organisation")
    whole = state.where("loop is not null").groupBy("loop").agg(*[F.sum(c).alias(f"loop_{c}") for c in columns])
    return state.join(whole, "loop", "left").select("node", *[(F.coalesce(f"loop_{c}", c) - F.col(f"own_{c}")).alias(c) for c in columns])


def leadership_report(keyed: DataFrame, lines: DataFrame) -> DataFrame:
    """The metric block of every leader's whole organisation, with its numbers of people and of direct reports.

    A leader is no part of the own organisation, even in a loop.  Leaders whose people have no events are left out.
    """
    managed = write_and_read(current_managers(lines), "managers")
    counts = keyed.where("employee_key is not null").groupBy("employee_key").agg(*count_aggregates())
    counters = [c for c in counts.columns if c != "employee_key"]
    # Somebody without a line is nobody's report, but may lead others.
    top = managed.select(F.col("manager_key").alias("employee_key")).where("employee_key is not null").distinct().join(managed, "employee_key", "left_anti")
    people = managed.select("employee_key", "manager_key", F.lit(1).cast("long").alias("members")).unionByName(
        top.select("employee_key", F.lit(None).cast("string").alias("manager_key"), F.lit(0).cast("long").alias("members")))
    people = people.join(counts, "employee_key", "left").fillna(0, counters)
    below = sums_below(people.withColumnsRenamed({"employee_key": "node", "manager_key": "up"}), ["members", *counters])
    direct = managed.where("employee_key != manager_key").groupBy(F.col("manager_key").alias("node")).agg(F.count(F.lit(1)).alias("direct_reports"))
    report = below.where("total_events > 0").join(direct, "node")
    return with_rates(report).select(F.col("node").alias("leader_key"), "direct_reports", "members", *METRIC_COLUMNS)
