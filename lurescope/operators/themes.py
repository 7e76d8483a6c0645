"""Email theme and business function scores, and each event's lure theme.

Category vectors come from the small ``text_categories`` lookup: it is
embedded by Spark with the same encoder as the texts, collected
and inlined as array literals.  Each different text is scored once, and the
scores are joined with the events.  Every function that compares texts takes
the encoder to do it with.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurescope.functions.phrases import first_phrase
from lurescope.functions.text import norm, norm_join
from lurescope.operators.encoders import LEXICAL, Encoder
from lurescope.session import write_and_read
from lurescope.sources.lookups import lookup_rows

EMAIL_THEME_SET = "email_theme"
BUSINESS_FUNCTION_SET = "business_function"
UNKNOWN_THEME = "unknown"


@dataclass(frozen=True)
class Category:
    name: str
    category_set: str
    position: int
    vector: tuple[float, ...]


def category_names(categories: DataFrame, category_set: str) -> list[str]:
    """The names of a set's categories, ordered by position."""
    rows = lookup_rows(categories.where(F.col("category_set") == category_set).select("position", "category"))
    return [name for _, name in sorted(rows)]


def load_categories(categories: DataFrame, category_set: str | None = None, encoder: Encoder = LEXICAL) -> list[Category]:
    """The categories with their descriptions' vectors, ordered by set and position."""
    df = categories
    if category_set is not None:
        df = df.where(F.col("category_set") == category_set)
    rows = lookup_rows(
        encoder.with_vectors(df, norm("description"), "vec").select("category", "category_set", "position", "vec")
    )
    rows = sorted(rows, key=lambda r: (r["category_set"], r["position"], r["category"]))
    return [Category(r["category"], r["category_set"], r["position"], tuple(r["vec"])) for r in rows]


def with_similarities(df: DataFrame, text: Column, cats: list[Category], suffix: str = "_similarity",
                      encoder: Encoder = LEXICAL) -> DataFrame:
    """One ``<category><suffix>`` column per category: dot product with the text's embedding."""
    return encoder.with_dots(df, text, {f"{c.name}{suffix}": c.vector for c in cats})


def with_text_similarities(df: DataFrame, key_cols: tuple[str, ...], text_of, cats: list[Category],
                           source: DataFrame | None = None, suffix: str = "_similarity",
                           encoder: Encoder = LEXICAL) -> DataFrame:
    """Similarity columns, with each distinct text scored once.

    ``text_of(*columns)`` builds the text from the raw ``key_cols``.  Their
    distinct combinations in ``source`` (by default ``df``; the raw deliveries
    hold all of them and need no deduplication) are scored, written and joined
    back null-safely.  Spark then knows their real size, and where it can't broadcast
    them, it can split a text that many events share.
    """
    def score(combos: DataFrame) -> DataFrame:
        return with_similarities(combos, text_of(*key_cols), cats, suffix, encoder)

    return _with_scores_of_texts(df, key_cols, score, source)


def _with_scores_of_texts(df: DataFrame, key_cols: tuple[str, ...], score, source: DataFrame | None) -> DataFrame:
    """Add the columns that ``score`` gives to the distinct ``key_cols`` of ``source``."""
    keys = [f"_key{i}" for i in range(len(key_cols))]
    combos = (df if source is None else source).select(*key_cols).distinct()
    scored = write_and_read(score(combos).withColumnsRenamed(dict(zip(key_cols, keys))), "scored-texts")
    same = [F.col(c).eqNullSafe(F.col(k)) for c, k in zip(key_cols, keys)]
    return df.join(scored, same, "left").drop(*keys)


def with_text_similarities_and_theme(df: DataFrame, cats: list[Category], keywords: DataFrame, source: DataFrame | None = None,
                                     encoder: Encoder = LEXICAL) -> DataFrame:
    """Email theme similarities and ``theme``, both found once per distinct template, subject and campaign."""
    def score(combos: DataFrame) -> DataFrame:
        return with_theme_from_scores(with_similarities(combos, norm_join(*EMAIL_TEXT_COLUMNS), cats, encoder=encoder), cats, keywords)

    return _with_scores_of_texts(df, (*EMAIL_TEXT_COLUMNS, "campaign"), score, source)


EMAIL_TEXT_COLUMNS = ("template", "subject")
BUSINESS_TEXT_COLUMNS = ("department", *[f"business_area_{i}" for i in range(1, 6)])


def business_text(*cols: str) -> Column:
    return norm_join(*(cols or BUSINESS_TEXT_COLUMNS))


def with_email_theme_scores(events: DataFrame, categories: DataFrame, source: DataFrame | None = None,
                            encoder: Encoder = LEXICAL) -> DataFrame:
    cats = load_categories(categories, EMAIL_THEME_SET, encoder)
    return with_text_similarities(events, EMAIL_TEXT_COLUMNS, norm_join, cats, source, encoder=encoder)


def with_business_function_scores(events: DataFrame, categories: DataFrame,
                                  source: DataFrame | None = None, encoder: Encoder = LEXICAL) -> DataFrame:
    cats = load_categories(categories, BUSINESS_FUNCTION_SET, encoder)
    return with_text_similarities(events, BUSINESS_TEXT_COLUMNS, business_text, cats, source, encoder=encoder)


def category_similarity(texts: DataFrame, categories: DataFrame, text_col: str = "text",
                        encoder: Encoder = LEXICAL) -> DataFrame:
    """One row per (text, category) with the unrounded similarity."""
    cats = load_categories(categories, encoder=encoder)
    dots = {f"_dot{i}": c.vector for i, c in enumerate(cats)}
    pairs = F.array(*[F.struct(F.lit(c.name).alias("category"), F.col(dot).alias("similarity")) for c, dot in zip(cats, dots)])
    scored = encoder.with_dots(texts.select(F.col(text_col).alias("text")), F.col("text"), dots)
    return scored.select("text", F.inline(pairs))


def best_theme_by_similarity(theme_cols: list[tuple[str, str]]) -> Column:
    """The theme with the highest similarity above 0; ties to the earlier (lower position) theme."""
    scores = [F.coalesce(F.col(col), F.lit(0.0)) for _, col in theme_cols]
    top = F.greatest(*scores) if len(scores) > 1 else scores[0]
    pick = F.lit(None).cast("string")
    for (theme, _), s in reversed(list(zip(theme_cols, scores))):
        pick = F.when(s == top, F.lit(theme)).otherwise(pick)
    return F.when(top > 0, pick)


def keyword_theme(text: Column, keywords: DataFrame) -> Column:
    """Theme of the smallest check_order with a keyword occurring in ``text`` as a substring."""
    rows = lookup_rows(keywords.select("check_order", "theme", "keyword"))
    return first_phrase(text, map(tuple, rows))["label"]


def with_theme(events: DataFrame, categories: DataFrame, keywords: DataFrame, scores_present: bool = False,
               source: DataFrame | None = None, encoder: Encoder = LEXICAL) -> DataFrame:
    """Add ``theme``: best similarity theme, else first keyword group, else 'unknown'."""
    cats = load_categories(categories, EMAIL_THEME_SET, encoder)
    df = events if scores_present else with_text_similarities(events, EMAIL_TEXT_COLUMNS, norm_join, cats, source, encoder=encoder)
    return with_theme_from_scores(df, cats, keywords)


def with_theme_from_scores(df: DataFrame, cats: list[Category], keywords: DataFrame) -> DataFrame:
    """``theme`` from similarity columns already present, with the keyword fallback.

    The fallback text is staged in its own column so the keyword chain reads
    it instead of re-normalising it in every branch.  Only events without a
    theme by score have one.
    """
    by_score = best_theme_by_similarity([(c.name, f"{c.name}_similarity") for c in cats])
    staged = df.withColumn("_by_score", by_score).withColumn(
        "_kw_text", F.when(F.col("_by_score").isNull(), F.concat(norm("subject"), F.lit(" "), norm("campaign"))))
    theme = F.coalesce("_by_score", keyword_theme(F.col("_kw_text"), keywords), F.lit(UNKNOWN_THEME))
    return staged.withColumn("theme", theme).drop("_by_score", "_kw_text")


def themed_counts(events: DataFrame, categories: DataFrame, keywords: DataFrame, keys: tuple[str, ...] = (),
                  count_col: str = "n", encoder: Encoder = LEXICAL) -> DataFrame:
    """Event counts per (keys, template, subject, campaign), each combination with its theme.

    A theme depends only on the template, subject and campaign, so events are
    first reduced to distinct combinations (partial aggregation on the map
    side) and the text scoring runs once per combination instead of per event.
    """
    combos = events.groupBy(*keys, "template", "subject", "campaign").agg(F.count(F.lit(1)).alias(count_col))
    return with_theme(combos, categories, keywords, encoder=encoder)
