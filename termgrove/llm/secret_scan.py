"""Finding secrets in texts: known forms, and strings that look random.

Keys and tokens are drawn evenly from an alphabet; names and words are not. Every long
run of letters and digits is given the smallest encoding it fits (hexadecimal, base 32,
capitals and digits, letters and digits, base 64) and put to three tests of even
randomness there: chi-squared over the alphabet, the number of runs above and below its
middle, and the correlation of neighbours. A small p-value says that the string is
ordinary; what can't be called ordinary is reported. These tests tell words too weakly
from random letters. A fourth one asks how likely the letters follow each other in the
documents, and how seldom letters and digits take turns: it marks file names and paths as
ordinary. Strings without digits are judged by the order of their letters alone.

Short strings are easily called either way, so the level is set for each length class
over all documents by the Benjamini-Hochberg rule: of the strings called ordinary, no
more than ``FALSE_SHARE`` are expected to be random ones (``FALSE_SHARE_LETTERS`` without digits).
"""

from __future__ import annotations

import functools
import math
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrove.llm.text_arrays import sized_slices
from termgrove.llm.toxicity import letter_triples
from termgrove.session import cut_lineage
from termgrove.sources.tables import read_table

FALSE_SHARE = 0.001
FALSE_SHARE_LETTERS = 0.01  # stricter on what is reported, as nearly all of these are words
MIN_RANDOM = 20
KINDS = ["assign", "access", "hex", "random"]

_ASSIGN = re.compile(r"""(?ai:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
_LONG = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{%d,}" % MIN_RANDOM)

_LOWER, _UPPER, _DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
_ENCODINGS = [
    {c: i for i, c in enumerate(alphabet)}
    for alphabet in (_DIGITS + "abcdef", _DIGITS + "ABCDEF", _UPPER + "234567", _DIGITS + _UPPER, _DIGITS + _LOWER, _DIGITS + _UPPER + _LOWER)
] + [{c: i for i, c in enumerate(_UPPER + _LOWER + _DIGITS + tail)} for tail in ("+/", "-_")]
_DIGIT = re.compile(r"[0-9]")
_MARKS = re.compile(r"[+/_-]+")
_PLAIN = re.compile(r"[^+/_-]{%d,}" % MIN_RANDOM)
_HEX_DIGITS = re.compile(r"(?=.*[0-9])(?=.*[A-Fa-f])(?:[0-9a-f]{%d,}|[0-9A-F]{%d,})" % (MIN_RANDOM, MIN_RANDOM))
_LETTER_RUN = re.compile(r"[a-z]{3,}")
_PARTS = [re.compile(r"[^+/]{%d,}" % MIN_RANDOM), re.compile(r"[^_-]{%d,}" % MIN_RANDOM)]
_BINS = 64
_SIZES = 13  # length classes; those of strings without digits follow

_SPAN = "array<struct<start: int, kind: int, end: int>>"
_TESTED = "array<struct<start: int, end: int, size: int, bin: int>>"


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def randomness(text: str) -> float | None:
    """Smallest p-value of the three tests, times three; None for a string without digits or encoding."""
    if not _DIGIT.search(text):
        return None
    encoding = next((e for e in _ENCODINGS if all(c in e for c in text)), None)
    if encoding is None:
        return None
    size, n = len(encoding), len(text)
    values = [encoding[c] for c in text]
    counts = [0] * size
    for v in values:
        counts[v] += 1
    chi = sum(c * c for c in counts) * size / n - n
    spread = 2 * (size - 1) * (n - 1) / n  # exact variance of the statistic for few characters
    p_even = 0.5 * math.erfc((chi - (size - 1)) / math.sqrt(2 * spread))
    high = [2 * v >= size for v in values]
    p_high = sum(encoding[c] * 2 >= size for c in encoding) / size
    turns = sum(a != b for a, b in zip(high, high[1:]))
    change = 2 * p_high * (1 - p_high)
    p_runs = _two_sided((turns - change * (n - 1)) / math.sqrt(change * (1 - change) * (n - 1)))
    middle, variance = (size - 1) / 2, (size * size - 1) / 12
    follow = sum((a - middle) * (b - middle) for a, b in zip(values, values[1:]))
    p_follow = _two_sided(follow / (variance * math.sqrt(n - 1)))
    return min(1.0, 3 * min(p_even, p_runs, p_follow))


def kind_changes(text: str) -> float:
    """The p-value that random characters change so seldom between small letters, capitals and digits.

    Marks belong to base 64 only, so a string with marks counts as drawn from all three kinds.
    """
    plain = _MARKS.sub("", text)
    kinds = [c.isdigit() + 2 * c.isupper() for c in plain]
    sizes = [size for kind, size in ((0, 26), (1, 10), (2, 26)) if kind in kinds or plain != text]
    change, n = 1 - sum(s * s for s in sizes) / sum(sizes) ** 2, len(plain) - 1
    turns = sum(a != b for a, b in zip(kinds, kinds[1:]))
    if len(sizes) < 2 or n < 1:
        return 1.0
    if n > 500:
        return 0.5 * math.erfc((n * change - turns) / math.sqrt(2 * n * change * (1 - change)))
    return min(1.0, sum(math.comb(n, k) * change**k * (1 - change) ** (n - k) for k in range(turns + 1)))


class LetterOrder:
    """How likely letters follow two others in the documents, and what random letters would reach."""

    def __init__(self, triples: np.ndarray):
        counts = triples.reshape(27, 27, 27)[1:, 1:, 1:] + 0.05
        log = np.log(counts / counts.sum(axis=2, keepdims=True))
        self.log, self.mean, self.spread = log.tolist(), float(log.mean()), max(float(log.std()), 1e-6)

    def randomness(self, text: str) -> float | None:
        """The p-value that random letters follow each other as well as these; None for too few letters."""
        codes = [ord(c) - 97 for c in _MARKS.sub("", text).lower()]
        if len(codes) < MIN_RANDOM * 3 // 4:
            return None
        reached = sum(self.log[a][b][c] for a, b, c in zip(codes, codes[1:], codes[2:]))
        return self._chance(reached, len(codes) - 2)

    def wording(self, text: str) -> float:
        """The same for the runs of letters in a string that also has other characters; 1 if there are none."""
        reached, n = 0.0, 0
        for run in _LETTER_RUN.findall(text.lower()):
            codes = [ord(c) - 97 for c in run]
            reached += sum(self.log[a][b][c] for a, b, c in zip(codes, codes[1:], codes[2:]))
            n += len(codes) - 2
        return self._chance(reached, n) if n else 1.0

    def _chance(self, reached: float, n: int) -> float:
        return 0.5 * math.erfc((reached - n * self.mean) / (self.spread * math.sqrt(2 * n)))

    def judge(self, text: str) -> float | None:
        """The p-value that counts for a string: small if it is ordinary, None if it can't be tested.

        Hexadecimal digits with marks, as in a UUID, and groups of equal length, as in a licence
        key, are tested without the marks between them.
        """
        if not _DIGIT.search(text):
            return self.randomness(text)
        if _HEX_DIGITS.fullmatch(plain := _MARKS.sub("", text)):
            return randomness(plain)
        if len({len(part) for part in _MARKS.split(text)}) == 1:
            text = plain
        even = randomness(text)
        if even is None:
            return None
        both = max(self.wording(text) * kind_changes(text), 1e-300)
        return min(even, both * (1 - math.log(both)))  # Fisher's way to join two p-values


def long_strings(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of the strings to test.

    Marks of both kinds of base 64 in one run mean that it is several strings, such as a
    path: it is cut at the marks of the one kind and, where that leaves nothing long, of the other.
    """
    for m in _LONG.finditer(text):
        if not (("+" in m[0] or "/" in m[0]) and ("-" in m[0] or "_" in m[0])):
            yield m.span()
            continue
        taken: list[tuple[int, int]] = []
        for parts in _PARTS:
            taken += [p.span() for p in parts.finditer(text, *m.span()) if all(p.end() <= s or e <= p.start() for s, e in taken)]
        yield from sorted(taken)


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of the secrets of known form, in order."""
    spans = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 8] if "=" in text or ":" in text else []
    spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(spans)


def _judged(order: LetterOrder, text: str, start: int, end: int) -> list[tuple[int, int, float]]:
    """``(start, end, p-value)`` of a string or, if it is ordinary as a whole, of the long parts between its marks."""
    p = order.judge(text[start:end])
    if p is None or p < FALSE_SHARE:
        parts = [(*m.span(), order.judge(m[0])) for m in _PLAIN.finditer(text, start, end)]
        if tested := [part for part in parts if part[2] is not None]:
            return tested
    return [] if p is None else [(start, end, p)]


def _scan(order: LetterOrder, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sized_slices(batches, "text"):
        known, tested = [], []
        for text in batch.column("text").to_pylist():
            spans = known_spans(text) if text else []
            known.append([{"start": s, "kind": k, "end": e} for s, k, e in spans])
            own = []
            for start, end in long_strings(text or ""):
                if any(s <= start and end <= e for s, _, e in spans):
                    continue
                for s, e, p in _judged(order, text, start, end):
                    size = min(_SIZES - 1, int(math.log2((e - s) / MIN_RANDOM) * 2)) + (0 if _DIGIT.search(text, s, e) else _SIZES)
                    own.append({"start": s, "end": e, "size": size, "bin": min(_BINS - 1, int(-4 * math.log10(max(p, 1e-300))))})
            tested.append(own)
        kinds = [pa.list_(pa.struct([(n, pa.int32()) for n in names])) for names in (("start", "kind", "end"), ("start", "end", "size", "bin"))]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(known, kinds[0]), pa.array(tested, kinds[1])], names=["doc_id", "known", "tested"])


def ordinary_levels(found: DataFrame) -> dict[int, int]:
    """For each length class, the lowest bin of p-values at which strings are called ordinary.

    Bin ``b`` holds p-values from ``10 ** (-(b + 1) / 4)`` to ``10 ** (-b / 4)``.
    """
    counts = found.select(F.inline("tested")).groupBy("size", "bin").count().collect()  # 26 x 64 rows at most
    levels = {}
    for size in {r["size"] for r in counts}:
        own = {r["bin"]: r["count"] for r in counts if r["size"] == size}
        total, below, share = sum(own.values()), 0, FALSE_SHARE if size < _SIZES else FALSE_SHARE_LETTERS
        for b in sorted(own, reverse=True):
            below += own[b]
            if 10 ** (-b / 4) <= share * below / total:
                levels[size] = b
    return levels


def secret_spans(docs: DataFrame) -> DataFrame:
    """``(doc_id, known, spans)``, one row per row of ``docs``.

    ``known`` lists secrets of known form as ``(start, kind, end)`` in code points, end
    exclusive, by start: assignments of 8 characters or more to a password, secret,
    token or API key (kind 0), access keys (1) and runs of 32 hexadecimal digits or more
    (2). ``spans`` adds strings that look random (3) and lie in none of these. Null and
    empty texts have no spans; rows without a ``doc_id`` and repeated rows are scanned like others.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    short = docs.select(F.regexp_replace("text", _LONG.pattern, " ").alias("text"))  # so that a key with many copies doesn't vouch for itself
    found = cut_lineage(texts.mapInArrow(functools.partial(_scan, LetterOrder(letter_triples(short))), f"doc_id long, known {_SPAN}, tested {_TESTED}"))
    levels = ordinary_levels(found)
    ordinary = F.create_map(*[F.lit(x) for pair in levels.items() for x in pair]) if levels else F.expr("map(-1, 0)")
    random = F.transform(
        F.filter("tested", lambda t: t["bin"] < F.coalesce(F.try_element_at(ordinary, t["size"]), F.lit(_BINS))),
        lambda t: F.struct(t["start"].alias("start"), F.lit(3).alias("kind"), t["end"].alias("end")),
    )
    return found.select("doc_id", "known", F.array_sort(F.concat("known", random)).alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def documents_secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the documents of a tables folder hold secrets, to mask them before training."""
    found = secret_spans(read_table(spark, tables_dir, "documents"))

    def count(kind: int) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(span_text(F.col("known")), 256).alias("base_sha256"),
        span_text(F.col("spans")).alias("spans"),
    )
