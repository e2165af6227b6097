"""Text helpers shared by the rule features and the request parser."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that make up a word: a Unicode letter, a Unicode number or "_".
WORD_CHARS = r"\p{L}\p{N}_"
# Unicode white space, written out so that Java and other regex engines agree.
WHITE_SPACE = r"\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"


def lower_or_empty(col: str | Column) -> Column:
    """Lower-case a text column (Unicode aware); null becomes the empty string."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.coalesce(c, F.lit("")))


def whole_word_pattern(*phrases: str) -> str:
    """A regex that finds any of ``phrases`` with no word character on either side."""
    alternatives = "|".join(phrases)
    return f"(^|[^{WORD_CHARS}])(?:{alternatives})([^{WORD_CHARS}]|$)"


def contains_any(text: Column, phrases: Iterable[str]) -> Column:
    """True when ``text`` holds any of ``phrases``, also within a word."""
    return reduce(or_, [text.contains(p) for p in phrases])


def has_word(text: Column, *phrases: str) -> Column:
    """True when ``text`` holds any of ``phrases``, which are plain text, as a whole word."""
    # Most texts hold none of them, and a plain search tells so many times faster than a pattern.
    return contains_any(text, phrases) & text.rlike(whole_word_pattern(*phrases))


def flag(condition: Column) -> Column:
    """A boolean condition as a 0/1 int, with null counted as 0."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def nan_to_null(col: str | Column) -> Column:
    """Treat NaN in a double column as null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def one_json_object(text: Column) -> Column:
    """The members of a JSON object as text by name; null unless ``text`` is one object and nothing else.

    A lone object may be followed by anything when parsed as such, so it is
    parsed as the only element of a list.
    """
    members = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>", {"mode": "PERMISSIVE"})
    return F.when(F.size(members) == 1, members[0])
