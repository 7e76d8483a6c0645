"""Question routing on made-up questions, against plain-Python versions of the rules."""

import re
from collections import Counter
import math

from lurescope.operators import routing as R

# made-up analyst questions and label catalogue for the tests
QUESTIONS = [
    (1, "Show click rate by city for Sept 2025"),
    (2, "profile for employee 0a1b2c3d-Q please"),
    (3, "top 5 risky employees with threshold 0.7"),
    (4, "who clicked in march?  "),
    (5, "predicted high risk population at 60%"),
    (6, None),
    (7, "   "),
    (8, "nothing relevant here"),
    (9, "xx0a1b2c3d-qq is not an id, may the report and click trends"),
    (10, "staff in harbour point and new harbour point, top 999999"),
]
LABELS = [("analytics", 0, "Counts and rates by a field", ["click rate by city"], ["rate", "by city"]),
          ("employee", 1, "Past record of one employee", ["profile for employee"], ["profile", "employee"]),
          ("prediction", 2, "Model estimates of probability", ["predict"], ["predict", "threshold", "high risk"])]
RULES = [(10, "prediction", "predicted high risk"), (30, "roster", "who clicked"), (70, "employee", "profile for")]


def frames(spark):
    q = spark.createDataFrame(QUESTIONS, "question_id long, text string")
    labels = spark.createDataFrame(LABELS, "label string, position int, description string, examples array<string>, keywords array<string>")
    rules = spark.createDataFrame(RULES, "priority int, label string, phrase string")
    zones = spark.createDataFrame([("harbour point", "US", 2), ("new harbour point", "US", 2)], "city string, zone string, zone_code int")
    return q, labels, rules, zones


def test_rules(spark):
    q, _, rules, _ = frames(spark)
    got = {r["question_id"]: (r["rule_label"], r["rule_score"]) for r in R.tag_by_rules(q, rules).collect()}
    assert got[2] == ("employee", 1.0) and got[4] == ("roster", 1.0) and got[5] == ("prediction", 1.0)
    assert got[6] == (None, None) and got[7] == (None, None) and got[8] == (None, None)


def _clean(t):
    t = re.sub(r"[^\w\s\-]", "", t)  # letters, digits, underscore, hyphen and spaces survive
    return t.strip().lower()


def _lexical(text):
    q = _clean(text)
    qt = Counter(re.findall(r"[a-z0-9_\-]+", q))
    best = None
    for label, pos, desc, ex, kws in LABELS:
        lt = Counter(re.findall(r"[a-z0-9_\-]+", _clean(" ".join([desc, *ex, *kws]))))
        dot = sum(qt[k] * lt[k] for k in qt)
        qn, ln = math.sqrt(sum(v * v for v in qt.values())), math.sqrt(sum(v * v for v in lt.values()))
        cos = dot / (qn * ln) if qn and ln else 0.0
        boost = sum(0.2 + (0.1 if re.search(r"(^| )" + re.escape(k) + r"( |$)", q) else 0.0) for k in kws if k in q)
        s = cos + boost
        if best is None or s > best[1]:
            best = (label, s)
    return best


def test_lexical_matches_python(spark):
    q, labels, _, _ = frames(spark)
    got = {r["question_id"]: (r["label"], r["score"]) for r in R.classify_lexical(q, labels).collect()}
    assert set(got) == {1, 2, 3, 4, 5, 8, 9, 10}
    for qid, text in QUESTIONS:
        if qid in got:
            label, score = _lexical(text)
            assert got[qid][0] == label and abs(got[qid][1] - score) < 1e-12


def test_hybrid_keeps_and_ranks(spark):
    q, labels, _, _ = frames(spark)
    rows = R.classify_hybrid(q, labels).collect()
    by = {}
    for r in rows:
        by.setdefault(r["question_id"], []).append(r)
    for qid, rs in by.items():
        rs.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rs] == list(range(1, len(rs) + 1))
        assert all(a["score"] >= b["score"] for a, b in zip(rs, rs[1:]))
        kept_hi = [r for r in rs if r["score"] >= 0.35]
        assert len(kept_hi) == len(rs) or len(rs) == 3
        amb = len(rs) >= 2 and rs[0]["score"] - rs[1]["score"] < 0.1
        assert all(r["ambiguous"] == amb for r in rs)
    assert 6 not in by and 7 not in by


def test_extract_fields(spark):
    q, _, _, zones = frames(spark)
    got = {r["question_id"]: r for r in R.extract_fields(q, zones).collect()}
    assert got[1]["year"] == 2025 and got[1]["month"] == 9
    assert got[2]["employee_id"] == "0a1b2c3d-q"
    assert got[3]["top_n"] == 5 and got[3]["threshold"] == 0.7
    assert got[4]["month"] == 3 and got[4]["outcome"] == 1
    assert got[5]["threshold"] == 0.6
    assert got[9]["employee_id"] is None and got[9]["month"] == 5 and got[9]["outcome"] == 2
    assert got[10]["city"] == "new harbour point" and got[10]["top_n"] == 10000
    assert all(v is None for k, v in got[6].asDict().items() if k != "question_id")


def test_route_prefers_rules(spark):
    q, labels, rules, zones = frames(spark)
    got = {r["question_id"]: r for r in R.route_questions(q, rules, labels, zones).collect()}
    assert got[2]["method"] == "rule" and got[2]["label"] == "employee" and got[2]["ambiguous"] is False
    assert got[1]["method"] == "score" and got[1]["label"] == "analytics"
    assert 6 not in got and 7 not in got
