"""Secrets in text: known key formats and strings of high entropy.

``find_secrets`` returns the spans of each text. Three kinds follow fixed formats:
``assign`` (a password-like name, ``=`` or ``:`` and a value), ``access`` (cloud access keys) and ``hex`` (long
hexadecimal strings). The kind ``entropy`` is found by measure: every long run of key characters is a candidate,
and a window slides over it whose Shannon entropy is kept up to date by adding one character's count and taking
away another's. The limit depends on the characters that the candidate is made of, because sixteen different
characters can never be as irregular as sixty-four. A candidate is measured and reported whole, also where a part of it
follows a fixed format; only one that lies within such a span adds nothing. Known harmless strings (an allow list) are left out.

NULL and empty texts have no spans. Offsets count code points, the end is exclusive.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
ASSIGNED_LENGTH = 12

WINDOW = 20
#: Character class of a candidate and the entropy in bits from which a window of 20 characters counts as random.
CLASS_LIMITS = (
    (re.compile(r"[0-9]+"), math.inf),
    (re.compile(r"[0-9a-fA-F-]+"), 2.9),
    (re.compile(r"[A-Za-z]+"), 4.0),  # above nearly all long names in program code
    (re.compile(r"[A-Za-z0-9]+"), 3.5),
    (re.compile(r"[A-Za-z0-9+/_=-]+"), 3.7),
)
#: Strings that look random but are none: record numbers (UUIDs), words joined by marks, keys printed in manuals.
ALLOWED = (
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r"[A-Za-z]*([-_/+=]+[A-Za-z]*)+",
    r".*EXAMPLE(KEY)?",
)
SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def highest_entropy(text: str, window: int = WINDOW) -> float:
    """Largest Shannon entropy (bits) of any ``window`` consecutive characters."""
    terms = [0.0, *(n * math.log2(n) for n in range(1, window + 1))]
    counts = Counter(text[:window])
    total = sum(terms[n] for n in counts.values())
    least = total
    for new, old in zip(text[window:], text, strict=False):
        if new != old:
            total += terms[counts[new] + 1] - terms[counts[new]] + terms[counts[old] - 1] - terms[counts[old]]
            counts[new] += 1
            counts[old] -= 1
            least = min(least, total)
    size = min(window, len(text)) or 1
    return math.log2(size) - least / size


def is_random(text: str) -> bool:
    return highest_entropy(text) >= next(limit for kind, limit in CLASS_LIMITS if kind.fullmatch(text))


def spans_of(text: str | None, allowed: re.Pattern) -> list[dict]:
    """Spans of one text by start, then kind in the order of ``KINDS``."""
    if not text:
        return []
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGNED_LENGTH]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)] + [("hex", *m.span()) for m in HEX.finditer(text)]
    known, at, reach = sorted(x[1:] for x in found), 0, 0
    for m in CANDIDATE.finditer(text):
        a, b = m.span()
        while at < len(known) and known[at][0] <= a:  # how far spans that begin up to here go
            at, reach = at + 1, max(reach, known[at][1])
        if reach < b and not allowed.fullmatch(m[0]) and is_random(m[0]):
            found.append(("entropy", a, b))
    found.sort(key=lambda x: (x[1], KINDS.index(x[0])))
    return [{"kind": k, "start": a, "end": b} for k, a, b in found]


def find_secrets(text: Column, allowed: Sequence[str] = ALLOWED) -> Column:
    """Array of (kind, start, end) for each whole text; ``allowed`` are patterns of harmless strings."""

    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def spans(texts: pa.Array) -> pa.Array:
        harmless = re.compile("|".join(f"(?:{p})" for p in allowed) or r"(?!)")
        return pa.array((spans_of(t.as_py(), harmless) for t in texts), type=SPANS)

    return spans(text)


def redact(text: Column, mark: str = "[SECRET]", allowed: Sequence[str] = ALLOWED) -> Column:
    """The text with every found span replaced by ``mark``; texts without one, and NULL, stay as they are."""

    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        harmless = re.compile("|".join(f"(?:{p})" for p in allowed) or r"(?!)")

        def one(t: str | None) -> str | None:
            out, at = [], 0
            for s in spans_of(t, harmless):
                if s["start"] >= at:
                    out += [t[at : s["start"]], mark]
                at = max(at, s["end"])
            return "".join([*out, t[at:]]) if out else t

        return pa.array((one(t.as_py()) for t in texts), type=pa.string())

    return clean(text)
