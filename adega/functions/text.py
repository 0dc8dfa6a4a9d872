"""Comparing texts that people typed."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F


@cache
def _plain_letters() -> tuple[str, str]:
    """Lower-case letters with diacritics in the Latin blocks, and the letters they are built on."""
    pairs = [(chr(c), unicodedata.normalize("NFD", chr(c))[0]) for c in [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)]]
    known = [(a, b) for a, b in pairs if a != b and a == a.lower()]
    return "".join(a for a, _ in known), "".join(b for _, b in known)


def plain(text: Column | str) -> Column:
    """Text without outer blanks, upper case and diacritics: ``'CONCLUÍDA '`` becomes ``'concluida'``."""
    col = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.translate(F.lower(F.trim(col)), *_plain_letters()), r"\p{Mn}+", "")
