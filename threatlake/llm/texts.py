"""Column expressions over texts.

White space here is space, tab, line feed, vertical tab, form feed and carriage return; a
word is a longest run of anything else. Null texts count as empty.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"


def whole(text: str | Column) -> Column:
    """The text, empty where it is null."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and nothing else.

    ``lower`` does just that to plain ASCII and is much faster there than ``translate``.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def words(text: Column) -> Column:
    """Array of the words of a text."""
    return F.filter(F.split(text, SPACES), lambda word: word != "")


def word_count(text: Column) -> Column:
    """Number of words, as a long.

    A split gives one part more than there are gaps; an empty part can only stand first or last.
    """
    parts = F.size(F.split(text, SPACES))
    edges = (F.when(text.rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
             + F.when(text.rlike(r"[\x20\x09-\x0D]\z"), 1).otherwise(0))
    return F.when(text.rlike(r"[^\x20\x09-\x0D]"), (parts - edges).cast("long")).otherwise(F.lit(0).cast("long"))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row.

    Inside array functions Spark may otherwise repeat an expression for every element.
    """
    return F.element_at(F.transform(F.array(value), use), 1)
