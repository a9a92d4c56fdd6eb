"""Column expressions over free text: code lists, dictionary lines, keywords."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.parse import _col

# Keywords that mark a modus-operandi description as naming a gun or weapon.
# They are matched as substrings of the lower-cased text, so 'begun' matches.
WEAPON_KEYWORDS = ("gun", "weapon")


def code_tokens(c: Column | str) -> Column:
    """Split a space-separated code list; empty tokens from doubled, leading or
    trailing spaces are dropped, order and repeats kept. NULL stays NULL."""
    return F.filter(F.split(_col(c), " "), lambda t: t != "")


def line_code(c: Column | str) -> Column:
    """Text before the first space of a dictionary line (the whole line without a space)."""
    return F.get(F.split(_col(c), " ", 2), 0)


def line_description(c: Column | str) -> Column:
    """Text after the first space of a dictionary line, unchanged; NULL without a space."""
    return F.get(F.split(_col(c), " ", 2), 1)


def contains_any(c: Column | str, words: Iterable[str]) -> Column:
    """True when the lower-cased text contains any of ``words``; NULL text gives NULL."""
    low = F.lower(_col(c))
    words = list(words)
    if not words:
        return F.lit(False)
    test = low.contains(words[0])
    for w in words[1:]:
        test = test | low.contains(w)
    return test


def mentions(c: Column | str, phrase: str) -> Column:
    """True when the lower-cased text contains ``phrase``; NULL never matches."""
    return F.coalesce(F.lower(_col(c)).contains(phrase.lower()), F.lit(False))


def upper_key(c: Column | str) -> Column:
    """Case-insensitive match key: the text upper-cased, untrimmed."""
    return F.upper(_col(c))


def any_token_in(tokens: Column, values: Iterable[str]) -> Column:
    """True when some element of the array equals one of ``values`` exactly.

    ``values`` is a small, already size-checked list; Spark turns the ``isin``
    into a hash-set lookup, so no join or explode is needed per row.
    """
    values = sorted(set(values))
    if not values:
        return F.lit(False)
    return F.coalesce(F.exists(tokens, lambda t: t.isin(values)), F.lit(False))
