"""NULL-aware Column helpers used across the jobs."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from sightline.functions.codes import COUNT_SENTINEL


def full_name(first: Column, last: Column) -> Column:
    """``first last``; NULL when either part is NULL."""
    return F.concat(first, F.lit(" "), last)


def one_line(text: Column) -> Column:
    """Replace every run of CR and LF characters by one space."""
    return F.regexp_replace(text, r"[\r\n]+", " ")


def normalised_name(text: Column) -> Column:
    """Trim, lower-case and collapse inner white space (for matching people)."""
    return F.lower(F.regexp_replace(F.trim(text), r"\s+", " "))


def is_main_site(parent_id: Column) -> Column:
    """A main site has no parent: NULL or -1."""
    return parent_id.isNull() | (parent_id == F.lit(-1))


def total_count(count: Column) -> Column:
    """Sum of usable counts (NULL and the placeholder skipped); 0 when none remain."""
    usable = F.when(count.isNotNull() & (count != F.lit(COUNT_SENTINEL)), count)
    return F.coalesce(F.sum(usable), F.lit(0)).cast("bigint")


def joined_distinct(col: Column, sep: str) -> Column:
    """Distinct non-NULL values sorted ascending and joined; NULL when none."""
    arr = F.array_sort(F.collect_set(col))
    return F.when(F.size(arr) > 0, F.array_join(arr, sep))


def average_rank(order_col: Column, *partition_cols) -> Column:
    """Rank within a group where ties share the mean of the ranks they span."""
    w = Window.partitionBy(*partition_cols).orderBy(order_col)
    ties = Window.partitionBy(*partition_cols, order_col)
    return (F.rank().over(w) + (F.count(F.lit(1)).over(ties) - 1) / 2.0).cast("double")


def round_even(col: Column, digits: int = 0) -> Column:
    """Round half to even, as statistical software does."""
    return F.bround(col, digits)
