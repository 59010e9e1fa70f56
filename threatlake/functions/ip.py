"""IP address and network expressions.

Spark has no IP type.  An address becomes three columns ``family`` (4 or 6), ``hi`` and
``lo``: IPv4 keeps its 32 bits in ``lo`` (``hi`` = 0), IPv6 splits its 128 bits into two
signed 64-bit words.  Networks use the same form plus a prefix length, so "address
inside network" becomes an equi-join on the address masked to each prefix length.

Masking and canonical text are native expressions; parsing the address grammar uses the
standard library inside an Arrow-batched UDF.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4_TEXT = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}$"


def _all_ones() -> Column:
    return F.lit(-1).cast("long")


def is_ipv4(text: Column) -> Column:
    """Dotted IPv4: four decimal octets 0-255, no leading zeros, nothing else."""
    return F.coalesce(text.rlike(IPV4_TEXT), F.lit(False))


def _ip_parser():
    """Batch parser for the UDF, built as a closure so it ships to Python workers by value
    (workers need not import this package)."""

    def words(text):
        import ipaddress

        try:
            addr = ipaddress.ip_address(text)
        except ValueError:
            return None
        if addr.version == 6 and addr.scope_id is not None:
            return None
        value = int(addr)
        hi, lo = value >> 64, value & ((1 << 64) - 1)
        return (addr.version, hi - (1 << 64) if hi >= (1 << 63) else hi,
                lo - (1 << 64) if lo >= (1 << 63) else lo)

    def parse_batch(texts: pd.Series) -> pd.DataFrame:
        import pandas

        # Addresses repeat heavily (hot addresses, weekly snapshots): parse each distinct
        # text of the Arrow batch once.
        parsed = {t: words(t) for t in texts.dropna().unique()}
        rows = [parsed.get(t) if isinstance(t, str) else None for t in texts]
        return pandas.DataFrame({
            "family": pandas.array([r[0] if r else None for r in rows], dtype="Int32"),
            "hi": pandas.array([r[1] if r else None for r in rows], dtype="Int64"),
            "lo": pandas.array([r[2] if r else None for r in rows], dtype="Int64"),
        })

    return parse_batch


def with_ip(df: DataFrame, text: str, prefix: str) -> DataFrame:
    """Add ``<prefix>family``, ``<prefix>hi`` and ``<prefix>lo`` for the address in column
    ``text`` (verbatim: no trimming).  All three are null when it is neither a dotted IPv4
    address nor a valid IPv6 address (embedded IPv4 tails allowed, zone ids not).

    IP grammar (compressed groups, embedded IPv4, leading-zero rules) is parsed by a
    vectorized Arrow UDF over the standard library, once per distinct text in a batch.
    Spark would run the parser again for each filter on its result; as a function that may change, it
    runs once per row.
    """
    parse = F.pandas_udf(_ip_parser(), "family INT, hi BIGINT, lo BIGINT").asNondeterministic()
    parsed = df.withColumn(prefix + "_parsed", parse(F.col(text)))
    return (parsed.withColumn(prefix + "family", F.col(prefix + "_parsed.family"))
            .withColumn(prefix + "hi", F.col(prefix + "_parsed.hi"))
            .withColumn(prefix + "lo", F.col(prefix + "_parsed.lo"))
            .drop(prefix + "_parsed"))


def mask_hi(family: Column, hi: Column, prefix_len: Column) -> Column:
    """High word with host bits cleared for a prefix length (IPv4 keeps hi = 0)."""
    return (F.when(family == 4, F.lit(0).cast("long"))
             .when(prefix_len >= 64, hi)
             .when(prefix_len == 0, F.lit(0).cast("long"))
             .otherwise(hi.bitwiseAND(
                 F.call_function("shiftleft", _all_ones(), F.lit(64) - prefix_len))))


def mask_lo(family: Column, lo: Column, prefix_len: Column) -> Column:
    """Low word with host bits cleared for a prefix length."""
    return (F.when(family == 4, lo.bitwiseAND(
                F.call_function("shiftleft", _all_ones(), F.lit(32) - prefix_len)))
             .when(prefix_len >= 128, lo)
             .when(prefix_len <= 64, F.lit(0).cast("long"))
             .otherwise(lo.bitwiseAND(
                 F.call_function("shiftleft", _all_ones(), F.lit(128) - prefix_len))))


def with_ip_text(df: DataFrame, family: str, hi: str, lo: str, out: str) -> DataFrame:
    """Add canonical address text: dotted decimal for IPv4, compressed lower-case IPv6.

    IPv6 drops leading zeros of each hextet and replaces the first longest run of two or
    more zero hextets with '::'.
    """
    tmp = out + "_iptxt_"
    fam, h, lw = F.col(family), F.col(hi), F.col(lo)
    v4 = F.concat_ws(".", *[F.shiftright(lw, s).bitwiseAND(F.lit(255)).cast("string")
                            for s in (24, 16, 8, 0)])
    hextets = [F.lower(F.hex(F.shiftrightunsigned(w, s).bitwiseAND(F.lit(65535))))
               for w in (h, lw) for s in (48, 32, 16, 0)]
    df = df.withColumn(tmp + "framed", F.when(fam == 6, F.concat(
        F.lit(":"), F.concat_ws(":", *hextets), F.lit(":"))))
    framed = F.col(tmp + "framed")
    compressed = None
    for run in range(8, 1, -1):
        pattern = ":" + ":".join(["0"] * run) + ":"
        step = F.when(F.instr(framed, pattern) > 0,
                      F.regexp_replace(framed, "^(.*?)" + pattern, "$1::"))
        compressed = step if compressed is None else F.coalesce(compressed, step)
    df = df.withColumn(tmp + "compressed", F.coalesce(compressed, framed))
    text6 = F.regexp_replace(F.regexp_replace(F.col(tmp + "compressed"), "^:(?!:)", ""),
                             "(?<!:):$", "")
    df = df.withColumn(out, F.when(fam == 4, v4).when(fam == 6, text6))
    return df.drop(tmp + "framed", tmp + "compressed")
