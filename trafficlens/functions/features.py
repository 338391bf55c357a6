"""Lexical features of a byte-view payload.

A payload in byte view holds one character per byte (U+0000-U+00FF).  Each
rate is a count divided by the payload's length; an empty payload has no
rate (null).  The six-element vectors feed the detectors:

* SQLi vector: [sql keyword flag, special-char rate, escape-prefix rate,
  upper-case rate, digit rate, space rate]
* XSS vector: the same with the XSS keyword flag first.

All counts use built-in string expressions; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# SQL-injection keywords; a case-insensitive substring match of any raises the
# flag.  No word boundaries: "color" contains "or".
SQL_KEYWORDS = (
    "and", "or", "xor", "sysobjects", "msysobjects", "version", "substr",
    "substring", "len", "length", "exists", "mid", "asc", "inner", "join",
    "xp_cmdshell", "exec", "having", "group by", "back up", "union select",
    "order by", "information", "schema", "load_file", "load data infile",
    "into outfile", "into dumpfile",
)

# Cross-site-scripting keywords, spelled as the detectors expect them
# ("activxobject" and "@ import" with its space are deliberate).
XSS_KEYWORDS = (
    "script", "alert", "prompt", "location", "hash", "src", "href", "@ import",
    "eval", "xmlhttprequest", "activxobject",
)

# Special marks counted by the special-character rate.  The leading full-width
# exclamation mark counts as its three UTF-8 bytes EF BC 81, each on its own.
SPECIAL_CHARS = "！\"#%&':;<>=?@[]\\/{}|$,*+-."

# Escape prefixes; each is counted on its own, so "&#x", "\\x" and "\\u" add 2.
ESCAPE_PREFIXES = ("&#", "&#x", "\\", "\\x", "\\u", "%")


def _byte_chars(text: str) -> list[str]:
    """Characters of ``text`` as bytes in byte view, duplicates removed."""
    out: list[str] = []
    for ch in text.encode("utf-8").decode("latin-1"):
        if ch not in out:
            out.append(ch)
    return out


def _char_class(chars: list[str]) -> str:
    return "[" + "".join(f"\\x{{{ord(c):X}}}" for c in chars) + "]"


SPECIAL_CLASS = _char_class(_byte_chars(SPECIAL_CHARS))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _count_literal(s: Column, literal: str) -> Column:
    """Non-overlapping occurrences of ``literal`` in ``s``."""
    removed = F.length(s) - F.length(F.replace(s, F.lit(literal), F.lit("")))
    return removed if len(literal) == 1 else F.floor(removed / len(literal))


def _count_class(s: Column, char_class: str) -> Column:
    return F.length(s) - F.length(F.regexp_replace(s, char_class, ""))


def _rate(count: Column, s: Column) -> Column:
    return F.try_divide(count.cast("double"), F.length(s).cast("double"))


def keyword_flag(s: Column | str, keywords: tuple[str, ...]) -> Column:
    """1 when any keyword occurs in ``s`` with A-Z lowered, else -1."""
    lowered = F.lower(_col(s))
    hit = None
    for word in keywords:
        cond = F.contains(lowered, F.lit(word))
        hit = cond if hit is None else (hit | cond)
    return F.when(hit, F.lit(1)).otherwise(F.lit(-1))


def sql_keyword_flag(s: Column | str) -> Column:
    return keyword_flag(s, SQL_KEYWORDS)


def xss_keyword_flag(s: Column | str) -> Column:
    return keyword_flag(s, XSS_KEYWORDS)


def special_char_count(s: Column | str) -> Column:
    return _count_class(_col(s), SPECIAL_CLASS)


def special_char_rate(s: Column | str) -> Column:
    s = _col(s)
    return _rate(special_char_count(s), s)


def escape_prefix_count(s: Column | str) -> Column:
    s = _col(s)
    total = None
    for prefix in ESCAPE_PREFIXES:
        c = _count_literal(s, prefix)
        total = c if total is None else total + c
    return total


def escape_prefix_rate(s: Column | str) -> Column:
    s = _col(s)
    return _rate(escape_prefix_count(s), s)


def upper_rate(s: Column | str) -> Column:
    s = _col(s)
    return _rate(_count_class(s, "[A-Z]"), s)


def digit_rate(s: Column | str) -> Column:
    s = _col(s)
    return _rate(_count_class(s, "[0-9]"), s)


def space_rate(s: Column | str) -> Column:
    s = _col(s)
    return _rate(_count_literal(s, " "), s)


def shared_rates(s: Column | str) -> list[Column]:
    """The five rates both vectors share, in vector order."""
    s = _col(s)
    return [
        special_char_rate(s),
        escape_prefix_rate(s),
        upper_rate(s),
        digit_rate(s),
        space_rate(s),
    ]


def sql_vector(s: Column | str) -> Column:
    s = _col(s)
    return F.array(sql_keyword_flag(s).cast("double"), *shared_rates(s))


def xss_vector(s: Column | str) -> Column:
    s = _col(s)
    return F.array(xss_keyword_flag(s).cast("double"), *shared_rates(s))


def feature_vector(s: Column | str, detector: str) -> Column:
    """The vector of ``detector`` ('sqli' or 'xss')."""
    if detector == "sqli":
        return sql_vector(s)
    if detector == "xss":
        return xss_vector(s)
    raise ValueError(f"unknown detector {detector!r}")
