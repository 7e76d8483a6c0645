"""Conversation routing and answers against plain loops."""

import random
from collections import defaultdict

from pyspark.sql import functions as F
from test_routing import LABELS, RULES, frames

from lurescope.functions.text import outcome
from lurescope.operators import routing as R
from lurescope.operators.answers import ASKED_FIELDS, answer_questions, asked_field
from lurescope.operators.conversations import route_conversations
from lurescope.plans.common import events

# made-up analyst questions for the tests
TEXTS = ["show the rate by city", "profile please", "threshold of what", "nothing relevant", "who clicked then", "predicted high risk", "profile for staff",
         "rate and profile", "high risk employee rate", None, " "]


def loop(rows, scores, rules):
    """One question after another, each among the labels used so far."""
    used, out = defaultdict(set), {}
    for qid, session, turn, text in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        if not (text or "").strip():
            continue
        if rules.get(qid):
            label, method, score = rules[qid], "rule", 1.0
        else:
            candidates = {k: v for k, v in scores[qid].items() if k in used[session]}
            method = "context" if candidates else "score"
            candidates = candidates or scores[qid]
            top = max(s for _, s in candidates.values())
            _, label, score = min((pos, k, s) for k, (pos, s) in candidates.items() if s >= top - 1e-9)
        if label in {x[0] for x in LABELS}:
            used[session].add(label)
        out[qid] = (session, label, method, score)
    return out


def test_equals_a_loop_over_long_sessions(spark):
    random.seed(5)
    rows = [(i, random.choice([0, 0, 0, 1, 2 + i // 5]), random.randint(1, 200), random.choice(TEXTS)) for i in range(600)]
    questions = spark.createDataFrame(rows, "question_id long, session_id long, turn int, text string")
    _, labels, rules, _ = frames(spark)
    tagged = {r.question_id: r.rule_label for r in R.tag_by_rules(questions, rules).collect()}
    staged = R.stage_text(questions, "text").select("question_id", R.hybrid_scores(F.col("text"), labels).alias("s")).collect()
    scores = {r.question_id: {e.label: (e.pos, e.score) for e in r.s} for r in staged}
    found = {r.question_id: tuple(r)[1:] for r in route_conversations(questions, rules, labels).collect()}
    expected = loop(rows, scores, tagged)
    assert found == expected
    assert {m for _, _, m, _ in found.values()} == {"rule", "context", "score"}
    # "roster" is a rule's label that no question can be scored for.
    assert "roster" in {label for _, label, _, _ in found.values()} and RULES[1][1] == "roster"


def test_asked_field(spark):
    texts = ["Departments in the CITY", "worst  dept?", "job   level", "monthly trend", "risk area", "hello", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", asked_field(F.col("t"))).collect()
    assert [v for _, v in sorted(rows)] == ["city", "department", "grade", "period", "org_area", None, None]


def test_answers_equal_filters_by_question(spark, small_dir):
    table = events(spark, small_dir).withColumn("outcome", outcome("event_type")).cache()
    people = [r[0] for r in table.where("employee_id is not null").groupBy(F.lower(F.trim("employee_id"))).count().orderBy(F.desc("count")).limit(5).collect()]
    random.seed(6)
    asked = [(i, random.choice([None, *ASKED_FIELDS]), random.choice([None, 2025, 2031]), random.choice([None, 3, 11]),
              random.choice([None, None, "london", "pune"]), random.choice([None, None, *people])) for i in range(120)]
    questions = spark.createDataFrame(asked, "question_id long, dimension string, year int, month int, city string, employee_id string")
    found = defaultdict(list)
    for r in answer_questions(questions, table).orderBy("question_id", "rank").collect():
        found[r.question_id].append((r["group_value"], r["rank"], r.total_events, r.clicked_count, r.reported_count, r.risk_score))

    rows = table.withColumn("period", F.date_format("sent_at", "yyyy-MM")).toPandas()
    norm = {c: rows[c].fillna("").str.split().str.join(" ").str.lower() for c in ("city", "employee_id")}
    for qid, field, year, month, city, person in asked:
        keep = rows.sent_at.notna()
        for own, wanted in ((rows.sent_at.dt.year, year), (rows.sent_at.dt.month, month), (norm["city"], city), (norm["employee_id"], person)):
            keep &= (own == wanted) if wanted is not None else True
        groups = defaultdict(list)
        for value, result in zip(rows[field][keep] if field else [None] * keep.sum(), rows.outcome[keep]):
            groups[value].append(result)
        expected = []
        for value, results in groups.items():
            n, clicks, reports = len(results), results.count(1), results.count(2)
            c, r = (20000 * clicks + n) // (2 * n), (20000 * reports + n) // (2 * n)
            expected.append((value, n, clicks, reports, (7 * c + 3 * (10000 - r) + 5) // 10 / 100))
        expected.sort(key=lambda x: (0 if field == "period" else -x[4], x[0] is None, x[0] or ""))
        expected = expected if field == "period" else expected[:20]
        assert found[qid] == [(v, i, *rest) for i, (v, *rest) in enumerate(expected, 1)], (qid, field, year, month, city, person)
    assert sum(map(bool, found.values())) > 30


def test_no_questions(spark, small_dir):
    table = events(spark, small_dir).withColumn("outcome", outcome("event_type"))
    empty = spark.createDataFrame([], "question_id long, dimension string, year int, month int, city string, employee_id string")
    assert answer_questions(empty, table).count() == 0
