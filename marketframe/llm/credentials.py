"""Credentials in texts: certain ones by their shape, weak ones only beside their counterparts.

Assignments, access keys and long hexadecimal keys are reported wherever they stand.  A credential
is often split into parts, an identifier, a secret and an endpoint, that look harmless alone.  Such
weak parts are reported only when complementary parts share a scope: their intervals, widened by
``SCOPE`` characters and cut at blank lines, overlap.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:int,end:int>>"
BASE_KINDS = ("assign", "access", "hex")
LINKED_KINDS = ("identifier", "secret", "endpoint")

SECRET_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ASSIGN_LENGTH = 6
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

IDENTIFIER = re.compile(r"""\b(?:user(?:name)?|login|account|client_?id|access_?id)["']?\x20*[:=]\x20*["']?([\w.@+-]{3,})""",
                        re.IGNORECASE | re.ASCII)
ENDPOINT = re.compile(r"""\b(?:[a-z][a-z0-9+]{1,15}://[^\s"'<>]{4,}|(?:host|server|endpoint)["']?\x20*[:=]\x20*["']?[\w.:/-]{4,})""",
                      re.IGNORECASE | re.ASCII)
WEAK_SECRET = re.compile(r"(?<![\w+/=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{12,}(?![\w+/=-])", re.ASCII)
SCOPE = 200


def base_spans(text: str) -> list[tuple[str, int, int]]:
    found = []
    lower = text.lower()
    if any(name in lower for name in SECRET_NAMES):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_LENGTH]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return found


def furthest(parts: list[tuple[int, int]]) -> list[int]:
    """For each part, sorted by start, the largest end up to it; an earlier part may contain later ones."""
    return list(accumulate((e for _, e in parts), max))


def linked_spans(text: str, base: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Weak parts with a complementary part in scope.

    A secret needs an identifier or endpoint; an identifier or endpoint needs a secret, for which
    any base finding counts too.  Parts inside a base finding are not reported again.
    """
    taken = sorted((s, e) for _, s, e in base)
    starts, ends = [s for s, _ in taken], furthest(taken)

    def free(start: int, end: int) -> bool:
        at = bisect_left(starts, end)
        return at == 0 or ends[at - 1] <= start

    names = [("identifier", *m.span()) for m in IDENTIFIER.finditer(text) if free(*m.span())]
    names += [("endpoint", *m.span()) for m in ENDPOINT.finditer(text) if free(*m.span())]
    if not names:
        return []
    covered = sorted((s, e) for _, s, e in names)
    name_starts, name_ends = [s for s, _ in covered], furthest(covered)
    secrets = []
    for m in WEAK_SECRET.finditer(text):
        at = bisect_left(name_starts, m.end())
        if free(*m.span()) and (at == 0 or name_ends[at - 1] <= m.start()):
            secrets.append(("secret", *m.span()))
    breaks = [m.start() for m in re.finditer(r"\n[ \t]*\n", text)]

    def near(part: tuple[str, int, int], other_starts: list[int], other_ends: list[int]) -> bool:
        """Of the parts that start before this one the last to end is nearest, of the others the first to start."""
        _, start, end = part
        at = bisect_right(other_starts, start)
        gaps = [(e, start) for e in other_ends[max(0, at - 1):at]] + [(end, s) for s in other_starts[at:at + 1]]
        return any(b - a <= SCOPE and bisect_left(breaks, a) == bisect_left(breaks, b) for a, b in gaps)

    keys = sorted(taken + [(s, e) for _, s, e in secrets])
    key_starts, key_ends = [s for s, _ in keys], furthest(keys)
    return ([p for p in names if near(p, key_starts, key_ends)]
            + [p for p in secrets if near(p, name_starts, name_ends)])


def find(text: str) -> list[tuple[str, int, int]]:
    base = base_spans(text)
    order = {kind: i for i, kind in enumerate(BASE_KINDS + LINKED_KINDS)}
    return sorted(base + linked_spans(text, base), key=lambda s: (s[1], order[s[0]], s[2]))


def secret_spans(text: Column) -> Column:
    """All findings of a whole text as (kind, start, end), by start; ends are exclusive.

    Positions count code points.  NULL and empty texts have no findings.
    """
    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": s, "end": e} for k, s, e in find(t or "")] for t in texts])

    return spans(text)


def redact(text: Column, mark: str = "[removed]") -> Column:
    """The text with every finding replaced by ``mark``; overlapping findings become one mark."""
    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        def one(t: str | None) -> str | None:
            parts, at = [], 0
            for _, start, end in find(t or ""):
                if start >= at:
                    parts += [t[at:start], mark]
                at = max(at, end)
            return t if not parts else "".join(parts) + t[at:]
        return texts.map(one, na_action="ignore")

    return clean(text)


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each finding, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
