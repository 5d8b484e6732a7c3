"""Toxicity scores that see through disguised spelling.

A disguised word is a word sent through a noisy channel: letters become look-alike digits
and signs, are repeated, masked or set apart. For such words the channel is undone by
Viterbi decoding: every character is a column of letters that it may stand for (or of
nothing), and the best path under a character language model is the restored word. The
language model counts letter triples of all documents.

Restored words are weighed by how much more often toxic than clean documents of the
training labels have them, or words that begin like them. Chance alone gives rare words
such weights too, so each is shrunk by the odds that it is chance. A logistic curve turns
a document's weights into a score.
"""

from __future__ import annotations

import functools
import math
import pickle
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrove.llm.text_arrays import LOWER_ASCII, byte_hash, sized_slices, text_bytes, word_spans
from termgrove.session import cut_lineage
from termgrove.sources.tables import read_table

THRESHOLD = 0.7
TRAINING_ROWS = 12_000
MEMO_WORDS = 1 << 18

#: Signs and the letters that they stand in for.
LOOK_ALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g", "@": "a",
    "$": "s", "!": "il", "|": "il", "+": "t", "(": "c",
}
_LETTERS = "abcdefghijklmnopqrstuvwxyz"
_MASKS, _GAPS = "*#", ".-_,'/\\"
_EDGES = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum())
_BEFORE = "".join(set(_EDGES) - set("$@!|"))  # marks that are never a word's first letter
_AFTER = "".join(set(_EDGES) - set("$@"))
_SIGN_RUN = re.compile(r"^[$@!|]{2,}|[$@]{2,}$")
_INSIDE = re.compile(r"[^\W\d_][^\w]*+(?:(?<=[@$!|+(*#.,'/\\-])|[0-9_][0-9@$!|+(*#._,'/\\-]*+)[^\W\d_]|(.)\1\1|^[0-9@$!|+(]+[^\W\d_]|[^\W\d_][0-9@$!|+(]+$")
_LONG_RUN = re.compile(r"(.)\1{8,}", re.DOTALL)
_JOINTS = re.compile(r"(?:[^\w@$!|+(*#]|_)+")  # marks that join words; look-alikes and masks stay in theirs
_DOUBLE = re.compile(r"(.)\1+", re.DOTALL)
_COST_SIGN, _COST_MASK, _COST_DROP = -1.0, -1.0, -0.5
_COST_KNOWN = math.log(1e-4)  # a known word is taken for one in ten thousand
_CHAR_BYTES = np.repeat([1, 2, 3, 4], [0xC0, 0x20, 0x10, 0x10])  # by a character's first byte in UTF-8


class LetterModel:
    """Log probabilities of a letter after two others; 0 stands for a word's edge and for all else."""

    def __init__(self, triples: np.ndarray):
        counts = triples.reshape(27, 27, 27) + 0.05
        self.log = np.log(counts / counts.sum(axis=2, keepdims=True)).tolist()

    def restore(self, word: str) -> str:
        """The likeliest word behind a disguised one, by Viterbi decoding over pairs of letters."""
        log, size = self.log, len(word)
        paths = {(0, 0, ""): (0.0, None)}  # last two letters, character last read: best path, linked backwards
        for place, char in enumerate(word):
            if char in _LETTERS:
                column = [(char, 0.0)]
            elif char in _MASKS:
                column = [(c, _COST_MASK) for c in _LETTERS] + [("", _COST_DROP)]
            else:
                column = [(c, _COST_SIGN) for c in LOOK_ALIKES.get(char, "")]
                column += [("", _COST_DROP)] if char in _GAPS or char in "!|+($" and place in (0, size - 1) else []
            step: dict = {}
            for (a, b, last), (score, path) in paths.items():
                options = [*column, ("", _COST_DROP)] if char == last else column
                for letter, cost in options or [(char, 0.0)]:
                    if letter:
                        c = ord(letter) - 96 if letter in _LETTERS else 0
                        key, value = (b, c, char), score + cost + log[a][b][c]
                    else:
                        key, value = (a, b, char), score + cost
                    if key not in step or value > step[key][0]:
                        step[key] = value, (path, letter) if letter else path
            paths = step
        path, restored = max(((score + log[a][b][0], path) for (a, b, _), (score, path) in paths.items()), key=lambda end: end[0])[1], []
        while path:
            path, letter = path
            restored.append(letter)
        return "".join(reversed(restored))

    def cut_words(self, text: str, known: dict[str, bool]) -> list[str]:
        """The likeliest words of a text without blanks, by Viterbi decoding: any place may be a word's edge.

        ``known`` has all endings of known words with doubled letters counted once, and
        whether each is a whole word. Letter triples alone can't tell 'a stupid' from 'as tupid'.
        """
        log, codes = self.log, [ord(c) - 96 if c in _LETTERS else 0 for c in text]
        edges = [(0.0, 0)]  # for each place, the best score with an edge there, and where the word before it starts
        first = later = (-math.inf, 0)  # the same within a word, after its first letter and after more
        for place, c in enumerate(codes):
            a, b = codes[place - 2] if place > 1 else 0, codes[place - 1] if place else 0
            later = max((first[0] + log[0][b][c], first[1]), (later[0] + log[a][b][c], later[1]))
            first = edges[place][0] + log[b][0][c], place
            best, ending = max((first[0] + log[0][c][0], place), (later[0] + log[b][c][0], later[1])), ""
            for start in range(place, -1, -1):
                if text[start] != ending[:1]:
                    ending = text[start] + ending
                if ending not in known:
                    break
                if known[ending]:
                    best = max(best, (edges[start][0] + _COST_KNOWN, start))
            edges.append(best)
        words, end = [], len(text)
        while end:
            start = edges[end][1]
            words.append(text[start:end])
            end = start
        return words[::-1]


def plain_word(word: str, letters: LetterModel) -> str:
    """A word in lower case without outer marks, restored if it looks disguised.

    More than eight equal characters in a row read like eight: no word has so many, and
    each one more is dropped at the same cost.
    """
    core = _LONG_RUN.sub(lambda run: run[1] * 8, _SIGN_RUN.sub("", word.lower().lstrip(_BEFORE).rstrip(_AFTER)))
    if len(core) >= 2 and _INSIDE.search(core):
        return letters.restore(core)
    return core.strip(_EDGES)


def word_features(word: str) -> list[str]:
    """The word and its first letters, so that inflected forms share weight.

    Doubled letters count once, as doubling is a disguise too; a word that has some
    (``=``) also stands for itself. Words of two characters stand for themselves only, and
    single characters for nothing: insults that are set apart would lend them weight.
    """
    if len(word) < 3:
        return [word] if len(word) == 2 else []
    single = _DOUBLE.sub(r"\1", word)
    return [single, *(single[:n] + "~" for n in (4, 5, 6) if len(single) > n), *([word + "="] if single != word else [])]


def joined_words(word: str) -> list[str]:
    """The parts of a word that marks join, such as ``such-an-idiot``; none if it is a single one."""
    parts = [part for part in _JOINTS.split(word) if part]
    return parts if len(parts) > 1 else []


@dataclass
class ToxicityModel:
    """Everything that scoring needs; its size has a bound that doesn't depend on the corpus."""

    triples: np.ndarray
    weights: dict[str, float] = field(default_factory=dict)
    curve: tuple[float, float, float] = (-3.0, 0.0, 0.0)

    def __post_init__(self):
        self.letters = LetterModel(self.triples)
        self.memo: dict[int, float] = {}

    @functools.cached_property
    def known_endings(self) -> dict[str, bool]:
        words = [f for f in self.weights if f[-1] not in "~="]
        return {word[n:]: False for word in words for n in range(len(word))} | dict.fromkeys(words, True)

    def plain_weight(self, word: str) -> float:
        return max((self.weights.get(f, 0.0) for f in word_features(word)), default=0.0)

    def word_weight(self, word: str) -> float:
        """Weight of a word; marks inside may be disguise or part its words, whichever weighs more."""
        whole, parts = plain_word(word, self.letters), joined_words(word)
        readings = [self.plain_weight(whole), sum(self.plain_weight(plain_word(part, self.letters)) for part in parts)]
        if sum(len(part) == 1 for part in parts) > 2:  # letters set apart, perhaps after another word
            readings.append(sum(map(self.plain_weight, self.letters.cut_words(whole, self.known_endings))))
        return max(readings)

    def spaced_weight(self, run: str) -> float:
        """Sum of the weights of all words in a run of letters that stood apart."""
        return sum(map(self.plain_weight, self.letters.cut_words(plain_word(run, self.letters), self.known_endings)))

    def evidence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Sum of the word weights of each text, and its number of words."""
        if len(self.memo) > MEMO_WORDS:
            self.memo = {}
        data, offsets = text_bytes(texts)
        spans = word_spans(data, offsets)
        distinct, first, which = np.unique(byte_hash(LOWER_ASCII[data])(spans.starts, spans.ends), return_index=True, return_inverse=True)
        raw, memo, keys = data.tobytes(), self.memo, distinct.tolist()
        for k, key in enumerate(keys):
            if key not in memo:
                at = first[k]
                memo[key] = self.word_weight(raw[spans.starts[at] : spans.ends[at]].decode())
        weights = np.fromiter(map(memo.__getitem__, keys), dtype=float, count=len(keys))[which]
        sums = np.diff(np.concatenate(([0.0], np.cumsum(weights)))[spans.text_first])
        for row, run in spaced_runs(raw, spans.starts, spans.ends, spans.text_first):
            sums[row] += self.spaced_weight(run)
        return sums.clip(min=0), np.diff(spans.text_first)

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-_inputs(*self.evidence(texts)) @ np.array(self.curve)))


def _inputs(sums: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.stack([np.ones(len(sums)), np.log1p(sums), np.log1p(100 * sums / np.maximum(words, 20))], axis=1)


def spaced_runs(raw: bytes, starts: np.ndarray, ends: np.ndarray, text_first: np.ndarray) -> Iterator[tuple[int, str]]:
    """Text set apart letter by letter: four single characters or more in a row, all of one text."""
    single = np.zeros(len(starts) + 2, dtype=bool)
    single[1:-1] = ends - starts == _CHAR_BYTES[np.frombuffer(raw, dtype=np.uint8)[starts]]
    cut = np.zeros(len(starts) + 1, dtype=bool)
    cut[text_first] = True
    firsts = np.flatnonzero(single[1:] & (~single[:-1] | cut))
    lasts = np.flatnonzero(single[:-1] & (~single[1:] | cut))
    for first, last in zip(firsts.tolist(), lasts.tolist()):
        if last - first < 4:
            continue
        row = int(np.searchsorted(text_first, first, side="right")) - 1
        yield row, b"".join(raw[starts[k] : ends[k]] for k in range(first, last)).decode()


def letter_triples(docs: DataFrame) -> np.ndarray:
    """How often each triple of letters (or word edges) occurs in all documents."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(27**3, dtype=np.int64)
        for batch in sized_slices(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            data = np.insert(LOWER_ASCII[data], offsets, 0)  # an edge around every text
            codes = np.where((data >= 97) & (data <= 122), data - 96, 0).astype(np.int32)
            total += np.bincount(codes[:-2] * 729 + codes[1:-1] * 27 + codes[2:], minlength=27**3)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(27**3), pa.int32()), pa.array(total)], names=["triple", "n"])

    rows = docs.select("text").mapInArrow(count, "triple int, n long").groupBy("triple").agg(F.sum("n")).collect()
    triples = np.zeros(27**3)
    triples[[r[0] for r in rows]] = [r[1] for r in rows]
    return triples


def in_training(doc_id: Column) -> Column:
    """Whether a document's label may be learned from; a third of all are held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 != 1, F.lit(False))


def train_toxicity_model(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from at most ``max_rows`` labelled documents, picked evenly by a hash of their ids.

    Letter triples are counted over all documents. Every word and word beginning that is more
    frequent in toxic documents has a weight, so the sample bounds their number. It is the log ratio of
    the shares of toxic and clean documents, times the probability that the difference is
    real: its likelihood ratio, against prior odds of one to the root of the number of
    words, as new words come about with the root of a text's length. Labels other than 0 and
    1 are left out; without any, every score is the same low one.
    """
    model = ToxicityModel(letter_triples(docs))
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    picked = known.where(in_training(F.col("doc_id"))).dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    sample = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(picked), "doc_id").select("toxic", "text")
    content = pickle.dumps(model)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, found, rows = pickle.loads(content).letters, {0: Counter(), 1: Counter()}, Counter()
        plain = functools.lru_cache(maxsize=1 << 15)(lambda word: tuple({f for part in (word, *joined_words(word)) for f in word_features(plain_word(part, letters))}))
        for batch in batches:
            for toxic, text in zip(batch.column("toxic").to_pylist(), batch.column("text").to_pylist()):
                rows[toxic] += 1
                found[toxic].update({f for word in set((text or "").split()) for f in plain(word)})
        for toxic, counts in found.items():
            counts[""] = rows[toxic]
            yield pa.RecordBatch.from_arrays([pa.array(list(counts)), pa.array([toxic] * len(counts), pa.int32()), pa.array(list(counts.values()))], names=["feature", "toxic", "n"])

    counts = cut_lineage(
        sample.mapInArrow(count, "feature string, toxic int, n long").groupBy("feature").agg(F.sum(F.expr("n * toxic")).alias("bad"), F.sum(F.expr("n * (1 - toxic)")).alias("good"))
    )
    totals = counts.agg(F.count("*").alias("features"), *[F.sum(F.expr(f"IF(feature = '', {n}, 0)")).alias(n) for n in ("bad", "good")]).first()
    if not totals["bad"] or not totals["good"]:
        return model
    bad, good = float(totals["bad"]), float(totals["good"])
    share_bad, share_good = F.col("bad") / bad, (F.col("good") + 0.5) / (good + 1)
    overall = (F.col("bad") + F.col("good")) / (bad + good)

    def gain(seen: Column, rows: float, share: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / rows / share)).otherwise(0.0)

    evidence = gain(F.col("bad"), bad, overall) + gain(F.col("good"), good, overall) + gain(bad - F.col("bad"), bad, 1 - overall) + gain(good - F.col("good"), good, 1 - overall)
    weight = F.log(share_bad / share_good) / (1 + math.sqrt(totals["features"]) * F.exp(-evidence))
    telling = counts.where("feature <> '' AND bad > 0").where(share_bad > 3 * share_good).select("feature", weight.alias("weight"))
    weights = {r["feature"]: r["weight"] for r in telling.collect()}
    model = ToxicityModel(model.triples, weights)
    model.curve = _fit_curve(*_training_points(sample, model))
    return model


def _training_points(sample: DataFrame, model: ToxicityModel) -> tuple[np.ndarray, np.ndarray]:
    content = pickle.dumps(model)

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = pickle.loads(content)
        for batch in sized_slices(batches, "text"):
            sums, words = own.evidence(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(sums), pa.array(words)], names=["toxic", "sums", "words"])

    rows = np.array(sample.mapInArrow(weigh, "toxic int, sums double, words long").collect(), dtype=float)  # max_rows at most
    return _inputs(rows[:, 1], rows[:, 2]), rows[:, 0]


def _fit_curve(inputs: np.ndarray, toxic: np.ndarray, ridge: float = 0.1) -> tuple[float, float, float]:
    """Logistic regression by Newton's method."""
    beta = np.zeros(inputs.shape[1])
    penalty = ridge * np.diag([0.0, *[1.0] * (inputs.shape[1] - 1)])
    for _ in range(50):
        p = 1 / (1 + np.exp(-inputs @ beta))
        slope = inputs.T @ (toxic - p) - penalty @ beta
        curvature = (inputs * (p * (1 - p))[:, None]).T @ inputs + penalty + 1e-6 * np.eye(len(beta))
        change = np.linalg.solve(curvature, slope)
        beta += change.clip(-3, 3)
        if np.abs(change).max() < 1e-8:
            break
    return tuple(beta.tolist())


@functools.lru_cache(maxsize=1)
def _loaded(content: bytes) -> ToxicityModel:
    return pickle.loads(content)


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, held_out, score, predicted)``, one row per row of ``docs``.

    ``held_out`` tells that the document's label was kept from training, ``predicted`` is 1
    from a score of 0.7 on. Null and empty texts get the score of a text without evidence.
    Only the text is scored.
    """
    model.memo = {}
    content = pickle.dumps(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _loaded(content)
        for batch in sized_slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(own.scores(batch.column("text")))], names=["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, score double")
    return rows.select("doc_id", (~in_training(F.col("doc_id"))).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that aren't predicted to be toxic, with all columns. Rows without a ``doc_id`` stay."""
    toxic = toxicity_scores(docs, train_toxicity_model(docs, labels)).where("predicted = 1").select("doc_id").distinct()
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)


def documents_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity scores of all documents of a tables folder, learned from its labels."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    return toxicity_scores(docs, train_toxicity_model(docs, labels))
