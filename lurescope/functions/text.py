"""Text normalisation expressions shared by every job.

All functions return Spark ``Column`` expressions, so they run inside
whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's Unicode white space class: space, tab, newline, no-break space and the
# other separators; a zero-width space is not white space.
_WHITE_SPACE_RUN = r"(?U)\s+"

# Spellings of a missing attribute value that fold into the category 'other'.
UNKNOWN_SPELLINGS = ("", "unknown", "unk", "null", "none", "nan", "na", "n/a", "not available")

# Outcome codes and the event-type spellings that map to them (after norm).
NO_ACTION_TYPES = ("no action", "noaction", "email view", "view", "viewed", "opened", "tm sent")
CLICKED_TYPES = ("email click", "clicked link", "clicked", "click")
REPORTED_TYPES = ("reported", "report", "reported phishing", "reported phish")
OUTCOME_LABELS = {0: "No Action", 1: "Clicked Link", 2: "Reported"}


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c: Column | str) -> Column:
    """Null to '', white-space runs to one space, trimmed, lower-cased."""
    collapsed = F.regexp_replace(F.coalesce(col_of(c), F.lit("")), _WHITE_SPACE_RUN, " ")
    return F.lower(F.trim(collapsed))


def norm_join(*cols: Column | str) -> Column:
    """norm of the normalised parts joined by single spaces (no stray spaces).

    Each normalised part has no edge spaces and single inner spaces, so
    joining the non-empty parts with one space already equals the norm of the
    joined text; the white-space regex runs once per part, not again.
    """
    return F.concat_ws(" ", *[nonempty_or_null(norm(c)) for c in cols])


def nonempty_or_null(c: Column) -> Column:
    # nullif evaluates its argument once
    return F.nullif(c, F.lit(""))


def fold_unknown(c: Column | str) -> Column:
    """norm, with the spellings of a missing value folded into 'other'."""
    return fold_normalized(norm(c))


def fold_normalized(v: Column | str) -> Column:
    """``fold_unknown`` of text that is normalised already; give it a column, as it reads ``v`` twice."""
    return F.when(col_of(v).isin(*UNKNOWN_SPELLINGS), F.lit("other")).otherwise(col_of(v))


def outcome(event_type: Column | str) -> Column:
    """Drill outcome code: 0 no action, 1 clicked, 2 reported, -1 anything else."""
    t = norm(event_type)
    return (
        F.when(t.isin(*NO_ACTION_TYPES), F.lit(0))
        .when(t.isin(*CLICKED_TYPES), F.lit(1))
        .when(t.isin(*REPORTED_TYPES), F.lit(2))
        .otherwise(F.lit(-1))
    )


def outcome_label(code: Column | str) -> Column:
    c = col_of(code)
    return (
        F.when(c == 0, F.lit(OUTCOME_LABELS[0]))
        .when(c == 1, F.lit(OUTCOME_LABELS[1]))
        .when(c == 2, F.lit(OUTCOME_LABELS[2]))
    )


def employee_key(employee_id: Column | str = "employee_id") -> Column:
    """The normalised employee id, null when it is blank."""
    return nonempty_or_null(norm(employee_id))


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (tabs included)."""
    return F.regexp_replace(col_of(c), r"(?U)^\s+|\s+$", "")
