"""Repair of text whose bytes were read with the wrong character set."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _byte_of() -> dict[str, int]:
    """The byte that each character stands for when UTF-8 is read as Windows-1252."""
    found = {chr(b): b for b in range(0x80, 0xA0)}
    for b in range(0x80, 0x100):
        character = bytes([b]).decode("cp1252", "ignore")
        found |= {character: b} if character else {}
    return found


_BYTE_OF = _byte_of()
_SPELLED = r"<U\+([0-9A-Fa-f]{4})>"


def _letters(first: int, last: int) -> str:
    return "[" + "".join(re.escape(c) for c, b in _BYTE_OF.items() if first <= b <= last) + "]"


_LATER = _letters(0x80, 0xBF)
_MISREAD = f"{_letters(0xC2, 0xDF)}{_LATER}|{_letters(0xE0, 0xEF)}{_LATER}{{2}}|{_letters(0xF0, 0xF4)}{_LATER}{{3}}"
#: What is left of a quote and a dash once nothing else can be repaired.
_LEFT_OVER = {0x91: "'", 0x96: "-"}


def _spelled(match: re.Match) -> str:
    character = chr(int(match[1], 16))
    return match[0] if "\ud800" <= character <= "\udfff" else character


def _misread(match: re.Match) -> str:
    try:
        return bytes(_BYTE_OF[c] for c in match[0]).decode("utf-8")
    except UnicodeDecodeError:
        return match[0]


def repaired(text: str) -> str:
    """``text`` with wrongly decoded letters and ``<U+XXXX>`` spellings set right; sound text stays."""
    before = None
    while text != before:
        before = text
        text = re.sub(_MISREAD, _misread, re.sub(_SPELLED, _spelled, text))
    return text.translate(_LEFT_OVER)


@F.pandas_udf(StringType())
def _repaired(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for part in texts:
        yield part.map(repaired, na_action="ignore")


def repair_encoding(text: Column) -> Column:
    """As ``repaired``; only text that may need it leaves the JVM."""
    doubtful = text.rlike(f"{_SPELLED}|{_MISREAD}|[\x91\x96]")
    return F.coalesce(_repaired(F.when(doubtful, text)), text)
