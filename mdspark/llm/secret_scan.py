"""Find secrets: known forms by pattern, unknown ones by their entropy."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_KEYWORDS = ("passw", "secret", "token", "api")
_ACCESS = re.compile("AKIA[A-Z0-9]{14,}")
_HEX = re.compile("[0-9a-f]{16,}")

ENTROPY = "entropy"
WINDOW = 20
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# Bits per character that 99.8% of random windows reach, by the size of their alphabet.
THRESHOLDS = {16: 2.74, 26: 3.08, 32: 3.20, 36: 3.28, 52: 3.44, 62: 3.54}
# Letter pairs that are common in the words of European languages and in names
# of code. Random strings hold few of them, whatever their entropy.
_PAIRS = frozenset(
    "th he in er an re nd on en at ou ed ha to or it is hi es ng st ar te se me nt ve of ea le ti as al ra ri ro ne li co de "
    "io el la om ll ec ic ce us ur ss ta ma si ca un ch ei ie ge sc be au di ns ht we qu ai eu ue os do da ad no po pa lo pe "
    "tr ia ac ci mo pr et na id so vi mi sh pl fi ct su ut il ir op em im ol am nc ke tu".split())
_CHANCE = len(_PAIRS) / 26**2
# Strings that look random but are no secrets: placeholders, UUIDs, dated paths.
ALLOWED = (
    r"(?i)example|sample|dummy|placeholder|changeme|your[_-]",
    r"^[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"(?:^|/)(?:19|20)[0-9]{2}[/-][0-9]{2}[/-][0-9]{2}",
)
# n log2 n for every count that a window can hold.
_WEIGHT = [n * math.log2(n) if n else 0.0 for n in range(WINDOW + 1)]


def _alphabet(text: str) -> int | None:
    """Size of the smallest usual alphabet with the string's letters and digits."""
    used = set(text)
    cases = any("a" <= c <= "z" for c in used) + any("A" <= c <= "Z" for c in used)
    digits = used & set("0123456789")
    if not cases:
        return None
    if digits and used <= set("0123456789abcdefABCDEF"):
        return 16
    if cases == 2:
        return 62 if digits else 52
    return 26 if not digits else 32 if digits <= set("234567") else 36


def _has_words(text: str) -> bool:
    """Whether common letter pairs are more frequent than chance explains."""
    low = text.lower()
    pairs = [a + b for a, b in zip(low, low[1:]) if a.isalpha() and b.isalpha()]
    expected = len(pairs) * _CHANCE
    return sum(p in _PAIRS for p in pairs) > expected + 3 * math.sqrt(expected * (1 - _CHANCE)) + 0.5


def looks_random(text: str) -> bool:
    """Whether the string has no words and some window reaches its alphabet's entropy.

    The window moves by one character at a time, so only two counts change.
    """
    kind = _alphabet(text)
    if kind is None or len(text) < WINDOW or _has_words(text):
        return False
    # Entropy is log2(window) - sum(n log2 n) / window.
    most = (math.log2(WINDOW) - THRESHOLDS[kind]) * WINDOW + 1e-9
    counts: dict[str, int] = {}
    total = 0.0
    for i, char in enumerate(text):
        n = counts.get(char, 0)
        counts[char] = n + 1
        total += _WEIGHT[n + 1] - _WEIGHT[n] if n < WINDOW else 0.0
        if i >= WINDOW - 1:
            if total <= most:
                return True
            old = text[i - WINDOW + 1]
            n = counts[old]
            counts[old] = n - 1
            total += _WEIGHT[n - 1] - _WEIGHT[n]
    return False


def find_secrets(text: str, allowed: Sequence[re.Pattern] = ()) -> tuple[list[tuple], list[tuple]]:
    """Spans ``(start, order, end, kind)`` of known forms, and of all secrets."""
    base = []
    low = text.lower()
    if any(word in low for word in _KEYWORDS):
        base += [(m.start(), 0, m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    if "AKIA" in text:
        base += [(m.start(), 1, m.end(), "access") for m in _ACCESS.finditer(text)]
    base += [(m.start(), 2, m.end(), "hex") for m in _HEX.finditer(text)]
    base.sort()
    more = [
        (m.start(), len(KINDS), m.end(), ENTROPY) for m in _CANDIDATE.finditer(text)
        if looks_random(m[0]) and not any(a < m.end() and m.start() < b for a, _, b, _ in base)
        and not any(p.search(m[0]) for p in allowed)
    ]
    return base, sorted(base + more)


def scan_secrets(docs: DataFrame, allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """Secrets of every whole text in ``docs`` (``doc_id`` and ``text`` are read).

    Returns one row per input row: ``doc_id``, ``base`` (known forms) and
    ``spans`` (those and random-looking strings that no pattern in
    ``allowed`` excuses): arrays of start, end and kind in order, in code
    points, ends exclusive. A null text has no spans; null ids, repeated rows
    and empty tables are allowed.
    """
    patterns = [re.compile(p) for p in allowed]
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_secrets(t.as_py() or "", patterns) for t in batch.column(1)]
            columns = [pa.array([[{"start": a, "end": b, "kind": k} for a, _, b, k in f[i]] for f in found], span) for i in (0, 1)]
            yield pa.record_batch([batch.column(0), *columns], ["doc_id", "base", "spans"])

    kind = "array<struct<start:int,end:int,kind:string>>"
    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return own.mapInArrow(run, f"doc_id long, base {kind}, spans {kind}")
