"""Who to follow up with: employees who click again and again, and managers whose teams need action."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lurescope.functions.metrics import count_aggregates, with_rates
from lurescope.functions.text import employee_key
from lurescope.operators.guidance import GuidanceLibrary, group_priorities


def repeat_clickers(keyed: DataFrame, least: int = 2) -> DataFrame:
    """Employees with at least ``least`` clicks in a row, with their longest and their current run.

    Events with an unrecognised outcome are left out first.  A run is known by
    the number of other outcomes before it.  That number is counted per day
    first and then within the day, so a mailbox with a large share of all
    events is spread over as many tasks as it has days.
    """
    seen = keyed.where(F.col("employee_key").isNotNull() & F.col("outcome").isin(0, 1, 2)).select(
        "employee_key", F.to_date("sent_at").alias("day"), "sent_at", "event_id", (F.col("outcome") != 1).cast("long").alias("other"))
    person = Window.partitionBy("employee_key")
    before = person.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = seen.groupBy("employee_key", "day").agg(F.sum("other").alias("others")).select(
        "employee_key", "day", F.coalesce(F.sum("others").over(before), F.lit(0)).alias("earlier"),
        F.sum("others").over(person).alias("all_others"))
    in_day = Window.partitionBy("employee_key", "day").orderBy("sent_at", "event_id")
    runs = seen.withColumn("within", F.sum("other").over(in_day)).where("other = 0").join(days, ["employee_key", "day"]) \
        .groupBy("employee_key", (F.col("earlier") + F.col("within")).alias("run"), "all_others") \
        .agg(F.count("*").alias("length"), F.min("sent_at").alias("start"))
    longest = F.max(F.struct("length", "start", "run"))
    return runs.groupBy("employee_key").agg(
        F.sum("length").alias("clicks"), longest.alias("longest"),
        F.coalesce(F.max(F.when(F.col("run") == F.col("all_others"), F.col("length"))), F.lit(0)).alias("current_run"),
    ).where(F.col("longest.length") >= least).select(
        "employee_key", "clicks", F.col("longest.length").alias("longest_run"), F.col("longest.start").alias("longest_run_start"), "current_run")


def current_managers(lines: DataFrame) -> DataFrame:
    """``(employee_key, manager_key)``: each employee's manager by their newest reporting line, null for a blank one."""
    return lines.select(employee_key("employee_id").alias("employee_key"), employee_key("manager_id").alias("manager_key"), "valid_from", "line_id") \
        .where("employee_key is not null").groupBy("employee_key") \
        .agg(F.max_by("manager_key", F.struct("valid_from", "line_id")).alias("manager_key"))


def manager_actions(keyed: DataFrame, lines: DataFrame, lib: GuidanceLibrary) -> DataFrame:
    """Prioritised actions for each manager's team; everybody without a manager is one team.

    Events are counted per employee before managers are joined, so a mailbox
    with a large share of all events is one row in the join.
    """
    people = keyed.groupBy("employee_key").agg(*count_aggregates())
    counters = [c for c in people.columns if c != "employee_key"]
    teams = people.join(current_managers(lines), "employee_key", "left").groupBy("manager_key").agg(
        F.count("employee_key").alias("team_employees"), *[F.sum(c).alias(c) for c in counters])
    return with_rates(teams).withColumn("priority", F.explode(group_priorities())).select(
        "manager_key", "priority", F.element_at(lib.text_map("group_action"), F.col("priority")).alias("action"),
        "team_employees", "total_events", "click_rate_percent", "no_action_rate_percent", "risk_score")
