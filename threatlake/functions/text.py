"""String expressions: Unicode-aware trimming, name keys, HTML stripping, truncation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (?U) makes \s match Unicode white space (tabs, newlines, no-break spaces) too.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def trim_ws(text: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def name_key(text: Column) -> Column:
    """Grouping key for names: trimmed (Unicode white space) and lower-cased."""
    return F.lower(trim_ws(text))


def strip_html(text: Column) -> Column:
    """Remove every <...> tag, collapse white-space runs to one space, trim.  Entities stay."""
    no_tags = F.regexp_replace(text, r"<[^>]+>", "")
    return trim_ws(F.regexp_replace(no_tags, r"(?U)\s+", " "))


def truncate_at_word(text: Column, max_len: int) -> Column:
    """Longer than max_len: first max_len-3 characters, cut back to the last space, plus '...'."""
    head = F.substring(text, 1, max_len - 3)
    cut = F.when(F.instr(head, " ") > 0, F.regexp_extract(head, r"(?s)^(.*) ", 1)).otherwise(head)
    return F.when(F.length(text) <= max_len, text).otherwise(F.concat(cut, F.lit("...")))


def shorten(text: Column, max_len: int) -> Column:
    """Longer than max_len: first max_len-3 characters plus '...'."""
    return F.when(F.length(text) <= max_len, text).otherwise(
        F.concat(F.substring(text, 1, max_len - 3), F.lit("...")))
