"""Text operators on request URIs, bodies and message keys.

Every function maps Columns to a Column built from Spark's built-in
expressions, so it runs inside whole-stage code generation with no Python
worker involved.

Semantics follow the detectors, which read JSON text as Unicode and
percent-decode it byte-wise:

* percent decoding turns each ``%XX`` into the one character U+00XX (Latin-1,
  never UTF-8 assembly), keeps ``+`` and leaves malformed escapes alone;
* the *byte view* of a decoded payload keeps characters up to U+00FF (one
  byte each) and writes higher ones as lower-case ``\\uXXXX`` or
  ``\\UXXXXXXXX`` escapes, so that rates count bytes;
* URL splitting skips scheme and authority, then takes params (after the first
  ``;`` of the last path segment), query (after the first ``?``) and fragment
  (after the first ``#``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Generic URI split: optional scheme, optional authority, then path (group 1),
# params (2), query (3) and fragment (4).  Every part is optional, so the
# pattern matches any string.
URL_PATTERN = (
    r"(?s)^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?"
    r"((?:[^?#]*/)?[^/;?#]*)(?:;([^?#]*))?(?:\?([^#]*))?(?:#(.*))?\z"
)

# Characters removed when a payload is stripped: the C0 white space controls,
# the information separators U+001C-U+001F, space, NEL, no-break space and the
# Unicode space separators (category Zs).
WHITESPACE_CLASS = r"[\t\n\x0B\f\r\x1C-\x20\x85\xA0\p{Zs}]"
WHITESPACE = "\t\n\x0b\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u202f\u205f\u3000"

# One well-formed UTF-8 multi-byte sequence, written over the Latin-1 view of
# the bytes (one character per byte).
_UTF8_MULTIBYTE = (
    r"[\xC2-\xDF][\x80-\xBF]"
    r"|\xE0[\xA0-\xBF][\x80-\xBF]"
    r"|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}"
    r"|\xED[\x80-\x9F][\x80-\xBF]"
    r"|\xF0[\x90-\xBF][\x80-\xBF]{2}"
    r"|[\xF1-\xF3][\x80-\xBF]{3}"
    r"|\xF4[\x80-\x8F][\x80-\xBF]{2}"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_payload(url: Column | str) -> Column:
    """Params, query and fragment of a URI, concatenated without delimiters."""
    return F.regexp_replace(_col(url), URL_PATTERN, "$2$3$4")


def url_path(url: Column | str) -> Column:
    """Path of a URI without the last segment's params, query and fragment."""
    return F.regexp_extract(_col(url), URL_PATTERN, 1)


def _percent_decode_once(s: Column) -> Column:
    # Escape what URL decoding would otherwise reject or rewrite: a '%' not
    # followed by two hex digits, and '+', which must stay a plus sign.
    s = F.regexp_replace(s, r"%(?![0-9A-Fa-f]{2})", "%25")
    s = F.regexp_replace(s, r"\+", "%2B")
    # Re-encode each escaped byte 0x80-0xFF as the UTF-8 form of U+0080-U+00FF,
    # so that the UTF-8 URL decoder yields exactly one Latin-1 character.
    s = F.regexp_replace(s, r"(?i)%C([0-9A-F])", "%C3%8$1")
    s = F.regexp_replace(s, r"(?i)%D([0-9A-F])", "%C3%9$1")
    s = F.regexp_replace(s, r"(?i)%E([0-9A-F])", "%C3%A$1")
    s = F.regexp_replace(s, r"(?i)%F([0-9A-F])", "%C3%B$1")
    s = F.regexp_replace(s, r"(?i)(?<!%C3)%([89AB][0-9A-F])", "%C2%$1")
    return F.url_decode(s)


def percent_decode(s: Column | str, depth: int = 1) -> Column:
    """Lenient byte-wise percent decoding, applied ``depth`` times.

    Strings without a ``%`` are returned as they are, which keeps the common
    case free of regular expressions.
    """
    out = _col(s)
    for _ in range(depth):
        out = F.when(F.instr(out, "%") > 0, _percent_decode_once(out)).otherwise(out)
    return out


def byte_view(s: Column | str) -> Column:
    """Escape characters above U+00FF as ``\\uXXXX`` / ``\\UXXXXXXXX``.

    Only rows holding such a character pay for the tokenization.
    """
    s = _col(s)
    tokens = F.regexp_extract_all(s, F.lit(r"(?s)[\x00-\xFF]+|."), 0)

    def escape(tok: Column) -> Column:
        cp = F.ascii(tok)
        hexdigits = F.lower(F.hex(cp))
        return (
            F.when(cp <= 255, tok)
            .when(cp <= 0xFFFF, F.concat(F.lit("\\u"), F.lpad(hexdigits, 4, "0")))
            .otherwise(F.concat(F.lit("\\U"), F.lpad(hexdigits, 8, "0")))
        )

    escaped = F.array_join(F.transform(tokens, escape), "")
    return F.when(s.rlike(r"[^\x00-\xFF]"), escaped).otherwise(s)


def strip_whitespace(s: Column | str) -> Column:
    """Remove white space (see ``WHITESPACE_CLASS``) from both ends."""
    return F.btrim(_col(s), F.lit(WHITESPACE))


def is_blank(s: Column | str) -> Column:
    """True when nothing but white space remains; null stays null."""
    return _col(s).rlike(rf"\A{WHITESPACE_CLASS}*\z")


def decode_utf8_lenient(b: Column | str) -> Column:
    """Bytes to text as UTF-8, dropping every byte that is not part of a
    well-formed sequence (no replacement character).  Null stays null."""
    b = _col(b)
    latin = F.decode(b, "ISO-8859-1")
    kept = F.regexp_replace(latin, rf"({_UTF8_MULTIBYTE})|[\x80-\xFF]", "$1")
    repaired = F.decode(F.encode(kept, "ISO-8859-1"), "UTF-8")
    return F.when(F.is_valid_utf8(b), b.cast("string")).otherwise(repaired)


def latin1_bytes(s: Column | str) -> Column:
    """The bytes a byte-view string stands for (one per character)."""
    return F.encode(_col(s), "ISO-8859-1")


def md5_hex(s: Column | str) -> Column:
    """Lower-case hex MD5 of a byte-view string's bytes."""
    return F.md5(latin1_bytes(s))


# First and last characters of the CJK range tested by ``is_chinese``.
CJK_FIRST = "一"
CJK_LAST = "龦"


def is_chinese(s: Column | str) -> Column:
    """Whole-string comparison against the CJK range U+4E00..U+9FA6.

    Strings compare in code-point order, so in effect the first character
    decides, except that a string starting with U+9FA6 and longer than one
    character sorts above the range.
    """
    s = _col(s)
    return (s >= F.lit(CJK_FIRST)) & (s <= F.lit(CJK_LAST))
