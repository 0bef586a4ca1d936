"""Parsing and repair of delivered text: dates, decimals, names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mis-decoded spelling seen in deliveries (UTF-8 read as Latin-1) and its repair.
MISDECODED = [("Ã©", "é")]


def parse_date_text(text: Column) -> Column:
    """Date from delivered text.

    Accepts ``yyyy-MM-dd``, ``d/M/yyyy`` and ``dd-MM-yyyy``, ignoring anything
    after the first space; a bare four-digit year gives 1 January.  Anything
    else, including impossible dates, gives NULL.
    """
    t = F.split(F.trim(text), " ", 2).getItem(0)
    iso = F.regexp_extract(t, r"^(\d{4})-(\d{2})-(\d{2})$", 0)
    dmy = F.regexp_extract(t, r"^(\d{1,2})/(\d{1,2})/(\d{4})$", 0)
    dmy_dash = F.regexp_extract(t, r"^(\d{2})-(\d{2})-(\d{4})$", 0)
    year = F.regexp_extract(t, r"^(\d{4})$", 1)

    def ymd(y: Column, m: Column, d: Column) -> Column:
        return F.try_to_date(F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0")), "yyyy-MM-dd")

    return (
        F.when(iso != "", F.try_to_date(iso, "yyyy-MM-dd"))
        .when(dmy != "", ymd(F.regexp_extract(dmy, r"(\d+)/(\d+)/(\d+)", 3),
                             F.regexp_extract(dmy, r"(\d+)/(\d+)/(\d+)", 2),
                             F.regexp_extract(dmy, r"(\d+)/(\d+)/(\d+)", 1)))
        .when(dmy_dash != "", ymd(F.regexp_extract(dmy_dash, r"(\d+)-(\d+)-(\d+)", 3),
                                  F.regexp_extract(dmy_dash, r"(\d+)-(\d+)-(\d+)", 2),
                                  F.regexp_extract(dmy_dash, r"(\d+)-(\d+)-(\d+)", 1)))
        .when(year != "", ymd(year, F.lit("1"), F.lit("1")))
    )


def parse_decimal(text: Column) -> Column:
    """Number from text that may use a decimal comma; unparsable gives NULL."""
    cleaned = F.regexp_replace(F.trim(text), ",", ".")
    return cleaned.try_cast("double")


def parse_count(text: Column) -> Column:
    """Whole count from text: ``0.0`` is 0; ``NULL``, empty or unparsable give NULL."""
    return parse_decimal(text).try_cast("bigint")


def repair_text(text: Column, replacements=MISDECODED) -> Column:
    """Repair mis-decoded accents, trim and collapse white space."""
    out = text
    for bad, good in replacements:
        out = F.replace(out, F.lit(bad), F.lit(good))
    return F.regexp_replace(F.trim(out), r"\s+", " ")


def repair_species_name(text: Column) -> Column:
    """Repaired name without a trailing ``s.l.`` (sensu lato) qualifier."""
    return F.regexp_replace(repair_text(text), r"\s+s\.l\.$", "")
