"""URL expressions: authority extraction and the normalized matching key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from threatlake.functions.text import trim_ws

# scheme://authority path ?query #fragment
_URL_PARTS = r"(?s)^([^:/?#]+)://([^/?#]*)([^?#]*)(\?[^#]*)?(#.*)?$"
_PATH_PARTS = r"(?s)^([^?#]*)(\?[^#]*)?(#.*)?$"


def url_authority(url: Column) -> Column:
    """Text after '://' up to the next '/', ports and user info kept; null without '://'."""
    return F.when(F.instr(url, "://") > 0, F.regexp_extract(url, r"(?s)://([^/]*)", 1))


def url_key(url: Column) -> Column:
    """Matching key of a URL.

    Trim white space, lower-case the scheme and the authority, and remove every trailing
    '/' from the path.  Port, path case, query and fragment are kept.
    """
    u = trim_ws(url)
    scheme = F.regexp_extract(u, _URL_PARTS, 1)
    authority = F.regexp_extract(u, _URL_PARTS, 2)
    path = F.regexp_extract(u, _URL_PARTS, 3)
    query = F.regexp_extract(u, _URL_PARTS, 4)
    fragment = F.regexp_extract(u, _URL_PARTS, 5)
    with_scheme = F.concat(F.lower(scheme), F.lit("://"), F.lower(authority),
                           F.regexp_replace(path, "/+$", ""), query, fragment)
    bare = F.concat(F.regexp_replace(F.regexp_extract(u, _PATH_PARTS, 1), "/+$", ""),
                    F.regexp_extract(u, _PATH_PARTS, 2), F.regexp_extract(u, _PATH_PARTS, 3))
    return F.when(u.rlike(_URL_PARTS), with_scheme).otherwise(bare)
