"""Answering many questions about drill events in one pass over the events.

A question's filters (year, month, city, employee) and the field it asks about
are data, not code.  Questions differ in which filters they set; there are few
such combinations, whatever the number of questions.  Each event is counted once
per combination in use, under its own values of those filters, and the counts are
then joined with the questions.  So no question is paired with events, and a
filter that matches most events costs no more than a narrow one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurescope.functions.metrics import METRIC_COLUMNS, count_aggregates, with_rates
from lurescope.functions.text import norm
from lurescope.operators.summaries import DEFAULT_TOP_N
from lurescope.session import write_and_read

#: Fields that questions ask about, in order of precedence, with the words that name them.
ASKED_FIELDS = {
    "city": ("city", "cities"),
    "department": ("department", "dept"),
    "grade": ("designation", "job level", "grade"),
    "org_area": ("area",),
    "campaign": ("campaign", "simulation"),
    "template": ("template",),
    "subject": ("subject",),
    "period": ("month", "trend"),
}
FILTERS = {"year": "int", "month": "int", "city": "string", "employee_id": "string"}


def asked_field(text: Column) -> Column:
    """The field that a question asks about, or null."""
    words = norm(text)
    field = F.lit(None).cast("string")
    for name, names in reversed(ASKED_FIELDS.items()):
        field = F.when(F.greatest(*[words.contains(w) for w in names], F.lit(False)), name).otherwise(field)
    return field


def answer_questions(questions: DataFrame, events: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """The metric block for every group that each question asks about, riskiest first.

    ``questions`` has ``question_id``, ``dimension`` (see ``asked_field``) and the
    filters ``year``, ``month``, ``city`` and ``employee_id``, null where unset;
    ``events`` are current events with ``outcome``.  A question has up to ``top_n`` rows,
    or all periods in time order.
    """
    asked = write_and_read(questions.select("question_id", "dimension", *[F.col(f).cast(t).alias(f) for f, t in FILTERS.items()]), "asked")
    shapes = asked.select("dimension", *[F.col(f).isNotNull().alias(f) for f in FILTERS]).distinct().collect()
    if not shapes:
        shapes = [dict.fromkeys(FILTERS, False) | {"dimension": None}]

    # Only events of employees that somebody asks about are counted by employee.
    people = write_and_read(asked.where("employee_id is not null").select(F.col("employee_id").alias("person"), F.lit(True).alias("asked_for")).distinct(), "asked-employees")
    own = {"year": F.year("sent_at"), "month": F.month("sent_at"), "city": norm("city"), "employee_id": F.col("person")}
    rows = events.withColumns({"person": norm("employee_id"), "period": F.date_format("sent_at", "yyyy-MM")}).join(people, "person", "left")
    groups = []
    for shape in shapes:
        group = F.struct(
            F.lit(shape["dimension"]).cast("string").alias("dimension"), *[(own[f] if shape[f] else F.lit(None)).cast(t).alias(f) for f, t in FILTERS.items()],
            (F.col(shape["dimension"]) if shape["dimension"] else F.lit(None)).cast("string").alias("group_value"))
        groups.append(F.when(F.col("asked_for"), group) if shape["employee_id"] else group)
    counted = rows.select("outcome", F.explode(F.array_compact(F.array(*groups))).alias("g")).select("outcome", "g.*")
    keys = ["dimension", *FILTERS]
    counts = write_and_read(counted.groupBy(*keys, "group_value").agg(*count_aggregates()), "counted-groups")

    # Questions that ask the same share one answer.
    different = asked.select(*keys).distinct()
    answers = with_rates(counts.join(different, _same(counts, different, keys), "left_semi"))
    ranked = answers.withColumn("rank", F.expr(
        f"row_number() over (partition by {', '.join(keys)} order by if(dimension <=> 'period', 0, risk_score) desc, group_value nulls last)"))
    ranked = ranked.where(~F.col("dimension").eqNullSafe("period") & (F.col("rank") <= top_n)).unionAll(ranked.where("dimension = 'period'"))
    answer = ranked.select(*[F.col(k).alias(f"answered_{k}") for k in keys], "group_value", "rank", *METRIC_COLUMNS)
    same = [F.col(k).eqNullSafe(F.col(f"answered_{k}")) for k in keys]
    return asked.join(answer, same).select("question_id", "dimension", "group_value", "rank", *METRIC_COLUMNS)


def _same(a: DataFrame, b: DataFrame, keys: list[str]) -> list[Column]:
    return [a[k].eqNullSafe(b[k]) for k in keys]
