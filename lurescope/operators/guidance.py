"""Guidance: risk drivers, focus areas, actions, courses and group priorities.

Advice text comes from the ``guidance_library`` lookup, which is size-checked,
collected and inlined as literal maps, so per-row guidance is a handful of
array expressions evaluated in generated code, with no join.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurescope.sources.lookups import lookup_rows

DRIVER_PLACES = 3
LOW_REPORTING, HIGH_NO_ACTION = "low_reporting", "high_no_action"
LOW_REPORTING_BELOW = 0.2
HIGH_NO_ACTION_FROM = 0.45
GENERAL_ACTIONS_FROM_CLICK = 0.3
MAX_ACTIONS = 6
ACTIONS_PER_FOCUS = 2
GROUP_HIGH_CLICK_RATE = 20.0
GROUP_MEDIUM_NO_ACTION_RATE = 70.0


class GuidanceLibrary:
    """The guidance lookup as plain dictionaries (kind -> topic -> texts in position order)."""

    def __init__(self, library: DataFrame):
        rows = lookup_rows(library.select("kind", "topic", "position", "text").distinct())
        by = defaultdict(lambda: defaultdict(list))
        for r in sorted(rows, key=lambda r: (r["kind"], r["topic"], r["position"])):
            by[r["kind"]][r["topic"]].append(r["text"])
        self.by = by

    def texts(self, kind: str, topic: str) -> list[str]:
        return list(self.by.get(kind, {}).get(topic, []))

    def first(self, kind: str, topic: str) -> str | None:
        t = self.texts(kind, topic)
        return t[0] if t else None

    def topic_map(self, kind: str, count: int | None = None) -> Column:
        """Literal map topic -> array of texts (the first ``count``)."""
        entries = []
        for topic, texts in sorted(self.by.get(kind, {}).items()):
            entries += [F.lit(topic), F.array(*[F.lit(t) for t in (texts[:count] if count else texts)])]
        if not entries:
            return F.create_map().cast("map<string,array<string>>")
        return F.create_map(*entries)

    def text_map(self, kind: str) -> Column:
        entries = []
        for topic, texts in sorted(self.by.get(kind, {}).items()):
            entries += [F.lit(topic), F.lit(texts[0])]
        if not entries:
            return F.create_map().cast("map<string,string>")
        return F.create_map(*entries)


def rounded_scores(themes: list[str], col_of_theme) -> list[Column]:
    return [F.round(F.coalesce(col_of_theme(t), F.lit(0.0)).cast("double"), 4) for t in themes]


def drivers(themes: list[str], col_of_theme, places: int = DRIVER_PLACES) -> Column:
    """array<struct<name, score>>: the top themes by rounded score, ties by theme order."""
    scored = F.array(*[
        F.struct((-s).alias("neg"), F.lit(i).alias("pos"), F.lit(t).alias("name"), s.alias("score"))
        for i, (t, s) in enumerate(zip(themes, rounded_scores(themes, col_of_theme)))
    ])
    top = F.slice(F.array_sort(scored), 1, places)
    return F.transform(top, lambda x: F.struct(x["name"].alias("name"), x["score"].alias("score")))


def with_top_risk_drivers(df: DataFrame, themes: list[str], col_of_theme) -> DataFrame:
    out = df.withColumn("_drivers", drivers(themes, col_of_theme))
    cols = {}
    for i in range(DRIVER_PLACES):
        cols[f"driver_{i + 1}"] = F.col("_drivers")[i]["name"]
        cols[f"score_{i + 1}"] = F.col("_drivers")[i]["score"]
    return out.withColumns(cols).drop("_drivers")


def focus_and_actions(themes: list[str], col_of_theme, p_click: Column, p_report: Column, p_no_action: Column,
                      lib: GuidanceLibrary) -> tuple[Column, Column]:
    """(focus_areas, actions) for one record of theme scores and outcome probabilities."""
    d = drivers(themes, col_of_theme)
    driver_focus = F.transform(F.filter(d, lambda x: x["score"] > 0), lambda x: x["name"])
    extra = F.array_compact(F.array(
        F.when(p_report < LOW_REPORTING_BELOW, F.lit(LOW_REPORTING)),
        F.when(p_no_action >= HIGH_NO_ACTION_FROM, F.lit(HIGH_NO_ACTION)),
    ))
    focus = F.concat(driver_focus, extra)
    focus_map = lib.topic_map("focus_action", ACTIONS_PER_FOCUS)
    empty = F.array().cast("array<string>")
    per_focus = F.flatten(F.transform(focus, lambda f: F.coalesce(F.element_at(focus_map, f), empty)))
    general2 = F.array(*[F.lit(t) for t in lib.texts("general_action", "general")[:2]]).cast("array<string>")
    general3 = F.array(*[F.lit(t) for t in lib.texts("general_action", "general")[:3]]).cast("array<string>")
    with_general = F.concat(per_focus, F.when(p_click >= GENERAL_ACTIONS_FROM_CLICK, general2).otherwise(empty))
    actions = F.when(F.size(focus) == 0, general3).otherwise(F.slice(F.array_distinct(with_general), 1, MAX_ACTIONS))
    return focus, actions


def training_plan(top_themes: DataFrame, lib: GuidanceLibrary) -> DataFrame:
    """Course and theme actions for each ranked theme (null course, empty list when absent)."""
    courses = lib.text_map("course")
    actions = lib.topic_map("theme_action")
    return top_themes.select(
        "rank", "theme", "clicks",
        F.element_at(courses, F.col("theme")).alias("course"),
        F.coalesce(F.element_at(actions, F.col("theme")), F.array().cast("array<string>")).alias("actions"),
    ).orderBy("rank")


def group_priorities() -> Column:
    """The priorities that a metric block calls for, most urgent first."""
    return F.array_compact(F.array(
        F.when(F.col("click_rate_percent") >= GROUP_HIGH_CLICK_RATE, F.lit("High")),
        F.when(F.col("no_action_rate_percent") >= GROUP_MEDIUM_NO_ACTION_RATE, F.lit("Medium")),
        F.lit("Standard"),
    ))


def group_actions(target: DataFrame, lib: GuidanceLibrary, key: str | None) -> DataFrame:
    """Prioritised actions for a one-row target (a group's or the organisation's metric block)."""
    texts = lib.text_map("group_action")
    target_col = F.col(key).cast("string") if key else F.lit(None).cast("string")
    return target.select(F.posexplode(group_priorities()).alias("_pos", "priority"), target_col.alias("target_city")).select(
        "priority", F.element_at(texts, F.col("priority")).alias("action"), "target_city"
    ).orderBy(F.when(F.col("priority") == "High", 0).when(F.col("priority") == "Medium", 1).otherwise(2))


def courses_for(themes: list[Column], lib: GuidanceLibrary) -> Column:
    courses = lib.text_map("course")
    items = F.array(*[F.when(t != "", F.element_at(courses, t)) for t in themes])
    return F.array_compact(items)
