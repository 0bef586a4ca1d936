"""Code lists of the monitoring database, as Column expressions.

The values are the programme's own labels; they are kept here in one place
so every job labels statuses the same way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Visit status codes and their labels.
VISIT_STATUS = {
    1: "per protocol",
    -1: "bad weather",
    -2: "method not followed",
    -3: "site inaccessible",
    -4: "site unsuitable",
}

# Visit validation codes and their labels.
VISIT_VALIDATION = {-1: "rejected", 10: "open", 100: "approved"}

# Observation validation codes and their labels; anything else is "open".
OBSERVATION_VALIDATION = {
    1: "open",
    2: "in review",
    3: "in review",
    4: "approved",
    5: "rejected",
    6: "cannot be judged",
    7: "validated through visit",
}

# Plant abundance classes: lower and upper bound of the number of individuals.
CLASS_BOUNDS = {
    "A": (0, 1),
    "B": (1, 5),
    "C": (5, 25),
    "D": (25, 50),
    "E": (50, 500),
    "F": (500, 5000),
    "G": (5000, 10000),
}

# Abundance classes binned from a count: (upper limit of the bin, class).
# 0 is its own class; above the last limit the class is "F".
COUNT_CLASS_LIMITS = [(0, "0"), (1, "A"), (5, "B"), (25, "C"), (50, "D"), (500, "E")]
ABOVE_LAST_LIMIT = "F"

# Classes a deliverer may enter by hand.
ENTERED_CLASSES = ["A", "B", "C", "D", "E", "F", "0"]

# The placeholder count that stands for "not counted".
COUNT_SENTINEL = 999

REJECTED_VISIT = -1
REJECTED_OBSERVATION = 5


def label(code: Column, mapping: dict, default: Column | None = None) -> Column:
    """Translate ``code`` through ``mapping``; unknown or NULL codes give ``default``."""
    expr = None
    for k, v in mapping.items():
        expr = F.when(code == F.lit(k), F.lit(v)) if expr is None else expr.when(code == F.lit(k), F.lit(v))
    return expr.otherwise(default if default is not None else F.lit(None).cast("string"))


def visit_status_label(status: Column) -> Column:
    return label(status, VISIT_STATUS)


def visit_validation_label(status: Column) -> Column:
    return label(status, VISIT_VALIDATION)


def observation_validation_label(status: Column) -> Column:
    return label(status, OBSERVATION_VALIDATION, F.lit("open"))


def not_rejected(validation_status: Column) -> Column:
    """Visits that are not rejected; an unknown status is kept."""
    return validation_status.isNull() | (validation_status != F.lit(REJECTED_VISIT))


def usable_count(count: Column) -> Column:
    """A count that enters totals: known and not the placeholder."""
    return count.isNotNull() & (count != F.lit(COUNT_SENTINEL))


def class_bounds(abundance_class: Column) -> tuple[Column, Column]:
    """Lower and upper bound of an abundance class; other codes give 0-0."""
    lo = hi = None
    for k, (a, b) in CLASS_BOUNDS.items():
        if lo is None:
            lo, hi = F.when(abundance_class == k, F.lit(a)), F.when(abundance_class == k, F.lit(b))
        else:
            lo, hi = lo.when(abundance_class == k, F.lit(a)), hi.when(abundance_class == k, F.lit(b))
    lo = F.when(abundance_class.isNull(), F.lit(None)).otherwise(lo.otherwise(F.lit(0)))
    hi = F.when(abundance_class.isNull(), F.lit(None)).otherwise(hi.otherwise(F.lit(0)))
    return lo.cast("bigint"), hi.cast("bigint")


def class_from_count(count: Column) -> Column:
    """Bin a count into an abundance class (NULL count gives NULL)."""
    expr = None
    for limit, cls in COUNT_CLASS_LIMITS:
        cond = count <= F.lit(limit)
        expr = F.when(cond, F.lit(cls)) if expr is None else expr.when(cond, F.lit(cls))
    return F.when(count.isNull(), F.lit(None).cast("string")).otherwise(
        expr.otherwise(F.lit(ABOVE_LAST_LIMIT)))


def abundance_class(code: Column, count: Column, measure: Column) -> tuple[Column, Column]:
    """Abundance class of a delivered plant record and whether it was entered.

    ``code`` is trimmed and upper-cased, ``0.0`` read as ``0``.  A code ``0``
    is discarded when the count is positive.  A remaining code among the
    entered classes is kept (entered = true); otherwise the class is binned
    from the count when the measure is a count or the count is zero.
    """
    c = F.upper(F.trim(code))
    c = F.when(c == "0.0", F.lit("0")).otherwise(c)
    c = F.when((c == "0") & (count > 0), F.lit(None).cast("string")).otherwise(c)
    entered = F.coalesce(c.isin(ENTERED_CLASSES), F.lit(False))
    binned = F.when((measure == "count") | (count == 0), class_from_count(count))
    return F.when(entered, c).otherwise(binned), entered
