"""Joining names that are spelled slightly differently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def words_in_order(name: Column) -> Column:
    """The words of a name in code point order, so that swapped name parts agree."""
    return F.array_join(F.array_sort(F.split(name, " ")), " ")


def _shortened(text: Column, most: int) -> Column:
    """The text and all it can become by removing up to ``most`` characters."""
    forms = F.array(text)
    for _ in range(most):
        fewer = F.transform(forms, lambda x: F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(x), F.lit(1))),
            lambda i: F.concat(F.substring(x, F.lit(1), i - 1), F.substring(x, i + 1, F.length(x)))))
        forms = F.array_distinct(F.concat(forms, F.flatten(fewer)))
    return forms


def similar_names(left: DataFrame, right: DataFrame, max_edits: int = 2) -> DataFrame:
    """``(left, right, edits)`` for all names at most ``max_edits`` apart.

    ``left`` and ``right`` have a column ``name`` without repeats.  An edit
    inserts, removes or replaces a character; the order of words doesn't
    count.  Two texts that few edits apart become equal when each loses as
    many characters, so names meet under (hashes of) their shortened forms and
    only those that meet are compared.
    """
    forms = lambda rows, side: rows.select(F.col("name").alias(side), F.explode(
        _shortened(words_in_order(F.col("name")), max_edits)).alias("form")).select(side, F.xxhash64("form").alias("form"))
    # a name has over a hundred forms, so neither side is ever small enough to broadcast
    met = forms(left, "left").join(forms(right, "right").hint("merge"), "form").select("left", "right").distinct()
    edits = F.levenshtein(words_in_order(F.col("left")), words_in_order(F.col("right")))
    return met.select("left", "right", edits.alias("edits")).where(F.col("edits") <= max_edits)
