"""Routing analyst questions to the job that answers them, over a question log.

Labels and rules are small lookups: they are size-checked, collected and
inlined, so each question is scored against every label by array
expressions in one narrow projection.  There is no join between questions
and labels, and identical texts always get identical routes.
"""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurescope.functions import embedding as E
from lurescope.functions.phrases import first_phrase
from lurescope.functions.text import norm
from lurescope.sources.lookups import lookup_rows

LEXICAL_TOKEN = r"[a-z0-9_\-]+"
KEYWORD_BOOST, WHOLE_KEYWORD_BOOST = 0.2, 0.1
PHRASE_WEIGHT, WORD_WEIGHT, EMBEDDING_WEIGHT = 4.0, 1.0, 0.35
KEEP_SCORE_FROM, FALLBACK_KEEP, AMBIGUOUS_GAP = 0.35, 3, 0.1
TOP_N_RANGE = (1, 10000)

# English month names (full, three-letter and 'sept') and their numbers.
MONTH_WORDS = {
    "january": 1, "february": 2, "march": 3, "april": 4, "may": 5, "june": 6, "july": 7, "august": 8,
    "september": 9, "october": 10, "november": 11, "december": 12,
    "jan": 1, "feb": 2, "mar": 3, "apr": 4, "jun": 6, "jul": 7, "aug": 8, "sep": 9, "sept": 9, "oct": 10,
    "nov": 11, "dec": 12,
}
OUTCOME_WORDS = (("no action", 0), ("click", 1), ("report", 2))


def blank(c: Column) -> Column:
    return c.isNull() | (norm(c) == "")


def clean(c: Column) -> Column:
    """Drop characters other than letters, digits, '_', '-' and white space; trim; lower-case."""
    kept = F.regexp_replace(F.coalesce(c, F.lit("")), r"(?U)[^\p{L}\p{Nd}_\-\s]", "")
    return F.lower(F.regexp_replace(kept, r"(?U)^\s+|\s+$", ""))


def lexical_tokens(c: Column) -> Column:
    return F.regexp_extract_all(c, F.lit(LEXICAL_TOKEN), 0)


def squared_count_norm(tokens: Column) -> Column:
    init = F.struct(F.lit(None).cast("string").alias("prev"), F.lit(0).cast("long").alias("run"),
                    F.lit(0).cast("long").alias("acc"))

    def step(s, t):
        same = F.coalesce(s["prev"] == t, F.lit(False))
        run = F.when(same, s["run"] + 1).otherwise(F.lit(1).cast("long"))
        acc = s["acc"] + F.when(same, F.lit(2) * s["run"] + 1).otherwise(F.lit(1).cast("long"))
        return F.struct(t.alias("prev"), run.alias("run"), acc.alias("acc"))

    return F.aggregate(F.array_sort(tokens), init, step, lambda s: s["acc"])


STAGED = ("_q_norm", "_q_low", "_q_clean", "_q_tokens", "_q_buckets", "_q_sq")


def stage_text(questions: DataFrame, text_col: str = "text") -> DataFrame:
    """The forms of a question's text that the scorers read, each computed once per row."""
    t = F.col(text_col)
    return (
        questions.withColumn("_q_norm", norm(t))
        .withColumn("_q_low", F.lower(F.coalesce(t, F.lit(""))))
        .withColumn("_q_clean", clean(t))
        .withColumn("_q_tokens", lexical_tokens(F.col("_q_clean")))
        .withColumn("_q_buckets", E.token_buckets(F.col("_q_norm")))
        .withColumn("_q_sq", E.squared_norm(F.col("_q_buckets")))
    )


def tag_by_rules(questions: DataFrame, rules: DataFrame, text_col: str = "text") -> DataFrame:
    """Label of the smallest-priority rule whose phrase occurs in norm(text); score 1.0."""
    return stage_text(questions, text_col).withColumns(rule_columns(F.col(text_col), rules)).drop(*STAGED)


def rule_columns(text: Column, rules: DataFrame) -> dict[str, Column]:
    """Reads the staged ``_q_norm`` column (see ``stage_text``)."""
    q = F.col("_q_norm")
    hit = first_phrase(F.when(text.isNotNull() & (q != ""), q), map(tuple, lookup_rows(rules.select("priority", "label", "phrase"))))
    return {
        "rule_label": hit["label"],
        "rule_priority": hit["position"],
        "rule_score": F.when(hit["label"].isNotNull(), F.lit(1.0)),
    }


def _label_rows(labels: DataFrame):
    text = F.concat_ws(" ", F.col("description"), F.array_join(F.col("examples"), " "),
                       F.array_join(F.col("keywords"), " "))
    emb_text = norm(F.concat_ws(" ", F.col("description"), F.array_join(F.col("examples"), " ")))
    rows = lookup_rows(
        E.with_embedding(labels, emb_text, "vec").select(
            "label", "position", "keywords", lexical_tokens(clean(text)).alias("tokens"), "vec")
    )
    return sorted(rows, key=lambda r: (r["position"], r["label"]))


def _best(entries: Column) -> Column:
    """The entry with the highest score, ties to the lowest position."""
    return F.array_sort(entries, lambda a, b: F.when(a["score"] > b["score"], -1).when(
        a["score"] < b["score"], 1).otherwise(F.when(a["pos"] < b["pos"], -1).when(a["pos"] > b["pos"], 1).otherwise(0)))


def lexical_scores(text: Column, labels: DataFrame) -> Column:
    """array<struct<pos, label, score>> of token cosine plus keyword boosts (reads staged columns)."""
    q = F.col("_q_clean")
    toks = F.col("_q_tokens")
    qn = F.sqrt(squared_count_norm(toks).cast("double"))
    entries = []
    for r in _label_rows(labels):
        counts = Counter(r["tokens"])
        lnorm = sum(v * v for v in counts.values()) ** 0.5
        if counts:
            cmap = F.create_map(*[x for k, v in sorted(counts.items()) for x in (F.lit(k), F.lit(float(v)))])
            dot = F.aggregate(toks, F.lit(0.0), lambda acc, t: acc + F.coalesce(F.element_at(cmap, t), F.lit(0.0)))
            cos = F.when((qn > 0) & F.lit(lnorm > 0), dot / (qn * F.lit(lnorm))).otherwise(F.lit(0.0))
        else:
            cos = F.lit(0.0)
        boost = F.lit(0.0)
        for kw in r["keywords"] or []:
            whole = q.rlike(r"(^| )" + re.escape(kw) + r"( |$)")
            boost = boost + F.when(q.contains(F.lit(kw)), F.lit(KEYWORD_BOOST) + F.when(whole, F.lit(WHOLE_KEYWORD_BOOST))
                                   .otherwise(F.lit(0.0))).otherwise(F.lit(0.0))
        entries.append(F.struct(F.lit(r["position"]).alias("pos"), F.lit(r["label"]).alias("label"),
                                (cos + boost).alias("score")))
    return F.array(*entries)


def classify_lexical(questions: DataFrame, labels: DataFrame, text_col: str = "text") -> DataFrame:
    best = _best(lexical_scores(F.col(text_col), labels))[0]
    return stage_text(questions.where(~blank(F.col(text_col))), text_col).select(
        "question_id", best["label"].alias("label"), best["score"].alias("score")
    )


def hybrid_scores(text: Column, labels: DataFrame) -> Column:
    """array<struct<pos, label, score>>: keyword hits (4 per phrase, 1 per word) + 0.35 * cosine."""
    low = F.col("_q_low")
    buckets = F.col("_q_buckets")
    entries = []
    for r in _label_rows(labels):
        kw_score = F.lit(0.0)
        for kw in r["keywords"] or []:
            w = PHRASE_WEIGHT if " " in kw else WORD_WEIGHT
            kw_score = kw_score + F.when(low.contains(F.lit(kw)), F.lit(w)).otherwise(F.lit(0.0))
        sim = E.dot_with_vector(buckets, r["vec"], F.col("_q_sq"))
        entries.append(F.struct(F.lit(r["position"]).alias("pos"), F.lit(r["label"]).alias("label"),
                                (kw_score + F.lit(EMBEDDING_WEIGHT) * sim).alias("score")))
    return F.array(*entries)


def hybrid_candidates(text: Column, labels: DataFrame) -> Column:
    """Kept candidates in rank order (score >= 0.35, else the best three) with the ambiguity flag."""
    ranked = _best(hybrid_scores(text, labels))
    kept_hi = F.filter(ranked, lambda e: e["score"] >= KEEP_SCORE_FROM)
    kept = F.when(F.size(kept_hi) > 0, kept_hi).otherwise(F.slice(ranked, 1, FALLBACK_KEEP))
    ambiguous = (F.size(kept) >= 2) & ((kept[0]["score"] - kept[1]["score"]) < AMBIGUOUS_GAP)
    return F.struct(kept.alias("kept"), ambiguous.alias("ambiguous"))


def classify_hybrid(questions: DataFrame, labels: DataFrame, text_col: str = "text") -> DataFrame:
    c = hybrid_candidates(F.col(text_col), labels)
    return (
        stage_text(questions.where(~blank(F.col(text_col))), text_col)
        .select("question_id", c.alias("_c"))
        .select("question_id", F.posexplode("_c.kept").alias("_i", "_e"), F.col("_c.ambiguous").alias("ambiguous"))
        .select("question_id", F.col("_e.label").alias("label"), F.col("_e.score").alias("score"),
                (F.col("_i") + 1).cast("int").alias("rank"), "ambiguous")
    )


def _first(text: Column, pattern: str, group: int = 0) -> Column:
    v = F.regexp_extract(F.coalesce(text, F.lit("")), pattern, group)
    return F.when(v != "", v)


def with_named_city(staged: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """``_q_city``: the longest city name in the question that stands between non-letters, the first of equally long ones.

    Questions are cut into runs of up to as many pieces as the longest name
    has, and the runs are joined with the names, so the work doesn't grow with the number of cities.
    """
    pieces = r"([\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+)"
    names = zone_lookup.select("city").where("city != ''").distinct()
    longest = names.agg(F.max(F.size(F.regexp_extract_all("city", F.lit(pieces))))).first()[0] or 1
    texts = staged.select("_q_norm").where("_q_norm != ''").distinct()
    runs = texts.withColumn("p", F.regexp_extract_all("_q_norm", F.lit(pieces))).select("_q_norm", F.explode(F.expr(
        f"flatten(transform(sequence(1, size(p)), i -> transform(sequence(1, {longest}), "
        "n -> named_struct('at', i, 'city', concat_ws('', slice(p, i, n))))))")).alias("run")).select("_q_norm", "run.*")
    found = runs.join(names, "city").groupBy("_q_norm").agg(
        F.min(F.struct((-F.length("city")).alias("size"), "at", "city"))["city"].alias("_q_city"))
    return staged.join(found, "_q_norm", "left")


def field_columns(text: Column) -> dict[str, Column]:
    """Typed request fields pulled out of the raw text (null when absent)."""
    month_alt = "|".join(sorted(MONTH_WORDS, key=lambda w: (-len(w), w)))
    month_map = F.create_map(*[x for k, v in MONTH_WORDS.items() for x in (F.lit(k), F.lit(v))])
    low = F.col("_q_low")

    emp = _first(text, r"(?i)(?<![\p{L}\p{Nd}])([0-9a-f]{8}-[a-z])(?![\p{L}\p{Nd}])", 1)
    year = _first(text, r"(?U)\b(20\d\d)\b", 1)
    month = _first(text, r"(?iU)\b(" + month_alt + r")\b", 1)
    top = _first(text, r"(?i)top (\d+)", 1)
    thr = _first(text, r"(?i)threshold\s*(?:of|=|:|at|is)?\s*(\d*\.?\d+)", 1).try_cast("double")
    pct = _first(text, r"(\d*\.?\d+)\s*%", 1).try_cast("double")
    threshold = F.when(thr.between(0.0, 1.0), thr).when(pct.between(0.0, 100.0), pct / 100.0)

    positions = [F.locate(w, low) for w, _ in OUTCOME_WORDS]
    found = F.filter(F.array(*[F.struct(p.alias("p"), F.lit(code).alias("code"))
                               for p, (_, code) in zip(positions, OUTCOME_WORDS)]), lambda e: e["p"] > 0)
    outcome = F.array_min(found)["code"]

    top_v = top.try_cast("double")
    lo, hi = TOP_N_RANGE
    return {
        "employee_id": F.lower(emp),
        "year": year.try_cast("int"),
        "month": F.element_at(month_map, F.lower(month)).cast("int"),
        "top_n": F.when(top_v.isNotNull(), F.least(F.greatest(top_v, F.lit(float(lo))), F.lit(float(hi)))).cast("int"),
        "threshold": threshold,
        "outcome": outcome.cast("int"),
        "city": F.col("_q_city"),
    }


def extract_fields(questions: DataFrame, zone_lookup: DataFrame, text_col: str = "text") -> DataFrame:
    cols = field_columns(F.col(text_col))
    return with_named_city(stage_text(questions, text_col), zone_lookup).select("question_id", *[v.alias(k) for k, v in cols.items()])


def route_questions(questions: DataFrame, rules: DataFrame, labels: DataFrame, zone_lookup: DataFrame,
                    text_col: str = "text") -> DataFrame:
    """Rule label when a rule hits, else the best hybrid label; plus the extracted fields."""
    t = F.col(text_col)
    rule = rule_columns(t, rules)
    cand = hybrid_candidates(t, labels)
    fields = field_columns(t)
    by_rule = rule["rule_label"].isNotNull()
    return with_named_city(stage_text(questions.where(~blank(t)), text_col), zone_lookup).select(
        "question_id",
        F.when(by_rule, rule["rule_label"]).otherwise(cand["kept"][0]["label"]).alias("label"),
        F.when(by_rule, F.lit("rule")).otherwise(F.lit("score")).alias("method"),
        F.when(by_rule, F.lit(1.0)).otherwise(cand["kept"][0]["score"]).alias("score"),
        F.when(by_rule, F.lit(False)).otherwise(cand["ambiguous"]).alias("ambiguous"),
        *[v.alias(k) for k, v in fields.items()],
    )
