"""The first of many phrases that a text holds."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

HIT = "label string, position int"
#: Up to this many phrases are tested one after another inside Spark.  More would not compile
#: and are found by an automaton, in one pass over the text.  The results are equal.
INLINED = 100


def first_phrase(text: Column, phrases: Iterable[tuple[int, str, str]], inlined: int = INLINED) -> Column:
    """``struct<label, position>`` of the first phrase that occurs anywhere in ``text``.

    ``phrases`` are ``(position, label, phrase)``.  The lowest position wins, equal ones by label.  Both
    fields are null where no phrase occurs or the text is null.  Null phrases are left out; an
    empty one occurs in every text.
    """
    ordered = sorted(p for p in phrases if p[2] is not None)
    # Phrases behind an empty one never win.
    ordered = ordered[: next((rank for rank, p in enumerate(ordered, 1) if not p[2]), None)]
    return _by_conditions(text, ordered) if len(ordered) <= inlined else _by_automaton(ordered)(text)


def _by_conditions(text: Column, ordered: list[tuple[int, str, str]]) -> Column:
    hit = F.struct(F.lit(None).cast("string").alias("label"), F.lit(None).cast("int").alias("position"))
    for position, label, phrase in reversed(ordered):
        found = F.struct(F.lit(label).alias("label"), F.lit(position).cast("int").alias("position"))
        hit = F.when(text.contains(F.lit(phrase)), found).otherwise(hit)
    return hit


def _by_automaton(ordered: list[tuple[int, str, str]]):
    def find(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = ahocorasick.Automaton()
        for rank, (_, _, phrase) in enumerate(ordered):
            if phrase and phrase not in automaton:
                automaton.add_word(phrase, rank)
        automaton.make_automaton()
        # An empty phrase can only be the last one.
        nothing = len(ordered) if ordered[-1][2] else len(ordered) - 1
        hits = [(label, position) for position, label, _ in ordered] + [(None, None)]
        for batch in texts:
            found = [hits[-1] if text is None else hits[min((rank for _, rank in automaton.iter(text)), default=nothing)]
                     for text in batch]
            yield pd.DataFrame({"label": pd.Series([label for label, _ in found], dtype="object"),
                                "position": pd.Series([position for _, position in found], dtype="Int32")})

    return F.pandas_udf(find, HIT)
