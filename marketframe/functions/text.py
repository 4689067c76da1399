"""Text, hashing and version helpers as JVM-side column expressions."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's ``str.strip()`` removes: Unicode white space plus the four
# ASCII information separators U+001C..U+001F.
_WS = r"[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space the way Python's ``str.strip()`` does.

    Spark's ``trim`` removes only the ASCII space; this also removes tabs, line
    breaks and the Unicode spaces.
    """
    return F.regexp_replace(c, rf"(?U)^{_WS}+|{_WS}+$", "")


def contains_pattern(term: Column) -> Column:
    """``'%' || term || '%'`` for a ``LIKE`` match in which ``%`` and ``_`` in the
    term stay wildcards.  A backslash, which Spark would read as an escape,
    is doubled so it matches itself."""
    return F.concat(F.lit("%"), F.replace(term, F.lit("\\"), F.lit("\\\\")), F.lit("%"))


def hmac_sha256_hex(key: str, message: Column) -> Column:
    """Lower-case hex HMAC-SHA256 of ``message`` under ``key`` (RFC 2104).

    The key is padded on the driver; the two hash passes are built-in ``sha2``
    calls, so the digest is computed inside whole-stage code generation.
    """
    block = 64
    raw = key.encode("utf-8")
    if len(raw) > block:
        raw = hashlib.sha256(raw).digest()
    raw = raw.ljust(block, b"\x00")
    inner_pad = bytes(b ^ 0x36 for b in raw)
    outer_pad = bytes(b ^ 0x5C for b in raw)
    inner = F.unhex(F.sha2(F.concat(F.lit(inner_pad), F.encode(message, "UTF-8")), 256))
    return F.sha2(F.concat(F.lit(outer_pad), inner), 256)


def version_parts(version: Column) -> Column:
    """Dotted version text as an array of comparable parts; NULL unless every part is ASCII digits.

    A part is its length without leading zeros and its digits, which order like the number itself
    at any length.  Arrays compare element by element and a proper prefix is smaller, so
    ``4.1 < 4.1.0`` and ``3.9 < 3.10.0``.
    """
    parts = F.split(version, r"\.", -1)

    def comparable(part: Column) -> Column:
        digits = F.regexp_replace(part, "^0+(?=[0-9])", "")
        return F.struct(F.length(digits).alias("length"), digits.alias("digits"))

    return F.when(F.forall(parts, lambda p: p.rlike("^[0-9]+$")), F.transform(parts, comparable))


def version_literal(text: str) -> Column:
    """A fixed dotted version as the same array type :func:`version_parts` yields."""
    return version_parts(F.lit(text))


def strict_json(text: Column) -> Column:
    """The parsed value of a text that is one JSON value; NULL for anything else.

    The parser stops after the first value.  Text after it would also break the list and the
    object that the value is put into, or show up as a second element.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    alone = listed.isNotNull() & named.isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull()
    return F.when(alone, F.try_parse_json(text))
