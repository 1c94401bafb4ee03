"""Text keys compared without regard to case or accents.

Folding is built from Spark expressions so it runs on the executors without
Python: one ``translate`` maps every character to its case-folded base letter
and drops combining marks, and the few letters that fold to several, such as
sharp s, are replaced one by one. The mapping is derived from the Unicode data
of every code point, not typed in.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_python(value: str | None) -> str | None:
    """Folding in plain Python: case folding and removal of marks, with whole Hangul syllables."""
    if value is None:
        return None
    plain = "".join(c for c in unicodedata.normalize("NFD", value) if unicodedata.category(c)[0] != "M")
    folded = unicodedata.normalize("NFD", plain.casefold())
    return unicodedata.normalize("NFC", "".join(c for c in folded if unicodedata.category(c)[0] != "M"))


@lru_cache(maxsize=1)
def _folding() -> tuple[str, str, dict[str, str]]:
    """Characters that fold to one other and then those that vanish, what the former fold to, and those that fold to several."""
    single, gone, several = {}, [], {}
    for code in range(0x110000):
        ch = chr(code)
        if 0xD800 <= code < 0xE000 or (folded := fold_python(ch)) == ch:
            continue
        if not folded:
            gone.append(ch)
        else:
            (single if len(folded) == 1 else several)[ch] = folded
    return "".join([*single, *gone]), "".join(single.values()), several


def fold(col: Column | str) -> Column:
    """Case- and accent-insensitive key of a text column; white space counts."""
    source, target, several = _folding()
    c = F.col(col) if isinstance(col, str) else col
    folded = F.translate(c, source, target)
    pattern = "[" + "".join(several) + "]"
    expanded = folded
    for letter, letters in several.items():
        expanded = F.replace(expanded, F.lit(letter), F.lit(letters))
    return F.when(folded.rlike(pattern), expanded).otherwise(folded)


def entrance_key(col: Column | str) -> Column:
    """Entrance name cleaned of edge spaces, inner space runs, case and accents."""
    c = F.col(col) if isinstance(col, str) else col
    return fold(F.trim(F.regexp_replace(c, r"\s+", " ")))


def full_name(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by one space; NULL when either part is NULL."""
    first = F.col(first) if isinstance(first, str) else first
    last = F.col(last) if isinstance(last, str) else last
    return F.concat(first, F.lit(" "), last)


def canonical_label(col: Column | str, labels: tuple[str, ...]) -> Column:
    """The declared spelling of a label compared without case; other values as given."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for label in labels:
        cond = F.lower(c) == label.lower()
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(c) if expr is not None else c


def is_label(col: Column | str, labels: tuple[str, ...]) -> Column:
    """True when the value equals one of the labels without regard to case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(c).isin([label.lower() for label in labels])
