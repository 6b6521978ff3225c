"""Toxicity by the passages that hold it.

Every word has a score: the log-odds that a text with it is toxic, against any
text, with a Dirichlet prior and less its standard error.  A word is judged by its
first letters too, so that inflected and coined forms of a stem count.  One scan
over a text finds all its passages of maximal score.  How high the best passage of
a harmless text gets follows an extreme-value distribution that grows with the log
of the text's length.  It tells how unlikely each passage is by chance, and a
logistic curve turns what all passages say together into a probability.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterable
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docferry.llm.rows import text_key, text_of
from docferry.llm.scratch import Scratch

#: Letters only: marks and digits around a word don't change it.
WORD = re.compile(r"[^\W\d_]+")
#: Lengths of the beginnings that a word is judged by, beside the whole word.
BEGINNINGS = (3, 4, 5, 6, 7)
#: The Dirichlet prior weighs as much as this many texts.
PRIOR_TEXTS = 4.0
#: Bits for the different words before a word.
CONTEXTS = 63
#: A word's log-odds count beyond so many standard errors.
STANDARD_ERRORS = 2.0
#: What each word of a passage costs, so that long harmless stretches end it.
WORD_COST = 0.1
#: A passage is significant if harmless texts have one as good this rarely.
SIGNIFICANT = 0.01
#: Mean of the standard Gumbel distribution.
EULER = 0.5772156649015329

PASSAGES = "array<struct<start:int,end:int,score:double>>"


def parts(word: str) -> list[str]:
    """The beginnings of a word, and the word itself (marked by a space)."""
    return [word[:n] for n in BEGINNINGS if len(word) >= n] + [word + " "]


def passages(scores: Iterable[float]) -> list[tuple[int, int, float]]:
    """All maximal-scoring runs (start, end, score), in one pass over the scores.

    Every part of a run scores less than the run, and no longer run has this
    property.
    """
    runs: list[tuple[int, int, float, float]] = []  # start, end, total before and after
    total = 0.0
    for at, score in enumerate(scores):
        total += score
        if score <= 0:
            continue
        start, low = at, total - score
        while True:
            k = len(runs) - 1
            while k >= 0 and runs[k][2] >= low:
                k -= 1
            if k < 0 or runs[k][3] >= total:
                break
            start, low = runs[k][0], runs[k][2]
            del runs[k:]
        runs.append((start, at + 1, low, total))
    return [(start, end, after - before) for start, end, before, after in runs]


@dataclass
class WordScores:
    """Log-odds of words and beginnings; others count as 0."""

    odds: dict[str, float]
    known: dict[str, float] = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return {"odds": self.odds, "known": {}}

    def of(self, words: list[str]) -> list[float]:
        if len(self.known) > 1 << 20:
            self.known.clear()
        for word in set(words).difference(self.known):
            self.known[word] = max((self.odds.get(p, 0.0) for p in parts(word)), key=abs) - WORD_COST
        return list(map(self.known.__getitem__, words))

    def passages(self, text: str) -> tuple[int, list[tuple[int, int, float]]]:
        """How many words a text has, and its passages, counted in words."""
        words = WORD.findall(text.lower())
        return len(words), passages(self.of(words))


@dataclass(frozen=True)
class Model:
    """Word scores, the distribution for harmless texts, and the logistic curve."""

    words: WordScores
    mode: float
    growth: float
    scale: float
    bias: float
    slope: float

    def surprise(self, score: float, n_words: int) -> float:
        """Minus the log of the chance that a harmless text has such a passage."""
        at = (score - self.growth * math.log(max(n_words, 1)) - self.mode) / self.scale
        return -math.log(-math.expm1(-math.exp(-at))) if at < 30 else at

    def evidence(self, found: list[float], n_words: int) -> float:
        """The best passage's surprise plus that of all other significant ones; 0 without any."""
        each = sorted((self.surprise(s, n_words) for s in found), reverse=True)
        return sum(each[:1]) + sum(s for s in each[1:] if s >= -math.log(SIGNIFICANT))

    def probability(self, evidence: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.slope * math.log1p(evidence), -50, 50))))


def _contexts(words: list[str]) -> dict[str, int]:
    """The words that each word and beginning follows, hashed into a bitmap."""
    after: dict[str, int] = {}
    for before, word in zip(["", *words], words):
        after[word] = after.get(word, 0) | 1 << zlib.crc32(before.encode("utf-8", "replace")) % CONTEXTS
    found: dict[str, int] = {}
    for word, bits in after.items():
        for part in parts(word):
            found[part] = found.get(part, 0) | bits
    return found


def _count_parts(texts: DataFrame) -> DataFrame:
    """How often every part occurs in the texts of each half and label.

    Counts texts, but no more than there are different words before the part.
    So a passage that many texts share counts about once.
    """

    def count(batches):
        for batch in batches:
            groups: dict[tuple, dict] = {}
            for text, toxic, half in zip(batch["text"], batch["toxic"], batch["half"]):
                group = groups.setdefault((int(toxic), int(half)), {})
                for part, bits in _contexts(WORD.findall(text.lower())).items():
                    n, before = group.get(part, (0, 0))
                    group[part] = n + 1, before | bits
            for (toxic, half), found in groups.items():
                n, before = zip(*found.values()) if found else ((), ())
                yield pd.DataFrame({"part": list(found), "n": n, "before": before, "toxic": toxic, "half": half})

    rows = texts.mapInPandas(count, "part string, n long, before long, toxic int, half int")
    each = rows.groupBy("part", "toxic", "half").agg(F.sum("n").alias("n"), F.bit_or("before").alias("before"))
    free = 1 - F.bit_count("before") / CONTEXTS
    different = F.when(free > 0.05, F.round(-CONTEXTS * F.log(free))).otherwise(F.col("n"))
    return each.groupBy("part").agg(*[
        F.sum(F.when((F.col("toxic") == t) & (F.col("half") == h), F.least("n", different)).otherwise(0)).alias(f"n{t}{h}")
        for t in (0, 1) for h in (0, 1)])


def log_odds(toxic: Column, harmless: Column, share: float) -> Column:
    """Log-odds of a part against ``share``, the share of toxic texts.

    Both counts get their share of the prior; what is within the standard error
    is 0.
    """
    t, h = toxic + PRIOR_TEXTS * share, harmless + PRIOR_TEXTS * (1 - share)
    odds = F.log(t / h) - math.log(share / (1 - share))
    return F.signum(odds) * F.greatest(F.abs(odds) - STANDARD_ERRORS * F.sqrt(1 / t + 1 / h), F.lit(0.0))


def logistic_fit(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Bias and slope of the logistic curve that fits best, by Newton's method.

    A weak pull towards 0 keeps the slope finite where the labels are separable.
    """
    features, at = np.column_stack([np.ones(len(x)), x]), np.zeros(2)
    pull = np.diag([1e-3, 1e-1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(features @ at, -30, 30)))
        slope = features.T @ (p - y) + pull @ at
        at = at - np.linalg.solve(features.T @ (features * (p * (1 - p))[:, None]) + pull, slope)
    return float(at[0]), float(at[1])


def _labelled(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """Distinct labelled texts of at most ``most`` documents, halved by hash."""
    chosen = (labels.where("doc_id is not null and toxic is not null").groupBy(F.col("doc_id").alias("labelled_id"))
              .agg((F.max("toxic") > 0).cast("int").alias("toxic"))
              .orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(most))
    texts = docs.select(docs["doc_id"].alias("id"), text_of(docs).alias("text")).join(
        F.broadcast(chosen), F.col("id") == F.col("labelled_id"))
    once = texts.groupBy(text_key(F.col("text")).alias("key")).agg(F.first("text").alias("text"), F.max("toxic").alias("toxic"))
    return once.select("text", "toxic", (F.pmod(F.col("key.a"), F.lit(2))).cast("int").alias("half"))


def train(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> Model:
    """Learn from the documents that ``labels`` (doc_id, toxic) has a label for.

    Up to ``most`` labelled documents count, drawn by hash of doc_id; equal texts
    count once.  The extreme-value distribution and the logistic curve are fitted
    to texts that the word scores they are fitted with have not seen: each half of
    the texts is scored by the words of the other.  Without toxic or without
    harmless texts, all texts have the share of toxic ones as their probability.
    """
    scratch = Scratch(docs.sparkSession, "toxicity")
    texts = scratch.store(_labelled(docs, labels, most), "labelled")
    n = {(r["toxic"], r["half"]): r["n"] for r in texts.groupBy("toxic", "half").agg(F.count("*").alias("n")).collect()}
    toxic, harmless = (sum(n.get((t, h), 0) for h in (0, 1)) for t in (1, 0))
    share = (toxic + 0.5) / (toxic + harmless + 1)
    if not toxic or not harmless:
        return Model(WordScores({}), 0.0, 0.0, 1.0, math.log(share / (1 - share)), 0.0)
    counts = _count_parts(texts)
    scored = counts.select("part", *[log_odds(F.col(f"n1{h}"), F.col(f"n0{h}"), share).alias(f"s{h}") for h in (0, 1)],
                           log_odds(F.col("n10") + F.col("n11"), F.col("n00") + F.col("n01"), share).alias("s"))
    # Of all parts in at most ``most`` texts, few differ from the share by more than chance.
    kept = scored.where("s0 != 0 or s1 != 0 or s != 0").toPandas()
    halves = [WordScores({p: s for p, s in zip(kept["part"], kept[c]) if s}) for c in ("s0", "s1")]

    def unseen(batches):
        for batch in batches:
            found = [halves[1 - h].passages(t) for t, h in zip(batch["text"], batch["half"])]
            yield pd.DataFrame({"toxic": batch["toxic"], "n_words": [n for n, _ in found],
                                "scores": [[s for *_, s in p] for _, p in found]})

    tried = scratch.store(texts.mapInPandas(unseen, "toxic int, n_words int, scores array<double>"), "tried")
    best = F.coalesce(F.array_max("scores"), F.lit(0.0))
    length = F.log(F.greatest("n_words", F.lit(1)))
    growth = max(tried.where("toxic = 0").agg(F.regr_slope(best, length)).first()[0] or 0.0, 0.0)
    mean, spread = tried.where("toxic = 0").select((best - growth * length).alias("x")).agg(F.mean("x"), F.stddev("x")).first()
    scale = max((spread or 1.0) * math.sqrt(6) / math.pi, 1e-3)
    words = WordScores({p: s for p, s in zip(kept["part"], kept["s"]) if s})
    model = Model(words, mean - EULER * scale, growth, scale, 0.0, 1.0)

    @F.pandas_udf("double")
    def evidence(scores: pd.Series, n_words: pd.Series) -> pd.Series:
        return pd.Series([math.log1p(model.evidence(list(s), n)) for s, n in zip(scores, n_words)], dtype=float)

    fit = tried.select("toxic", evidence("scores", "n_words").alias("x")).toPandas()  # at most ``most`` rows
    bias, slope = logistic_fit(fit["x"].to_numpy(), fit["toxic"].to_numpy(float))
    return replace(model, bias=bias, slope=slope)


def _spans(text: str, found: list[tuple[int, int, float]]) -> list[tuple[int, int, float]]:
    """Passages counted in characters instead of words."""
    if not found:
        return []
    words = [m.span() for m in WORD.finditer(text)]
    if len(words) <= found[-1][1] - 1:  # lower-casing split a word
        words = [m.span() for m in WORD.finditer(text.lower())]
    return [(words[start][0], words[end - 1][1], score) for start, end, score in found]


def toxicity(text: Column, model: Model) -> Column:
    """Struct of ``score``, the probability that a text is toxic, and ``passages``.

    Passages are the significant ones, from character ``start`` up to ``end``.
    Null counts as empty; a text without words has the score of a harmless one.
    """

    @F.pandas_udf(f"score double, passages {PASSAGES}")
    def judge(texts: pd.Series) -> pd.DataFrame:
        scores, spans = [], []
        for text in texts:
            n, found = model.words.passages(text)
            scores.append(model.probability(model.evidence([s for *_, s in found], n)))
            spans.append(_spans(text, [p for p in found if model.surprise(p[2], n) >= -math.log(SIGNIFICANT)]))
        return pd.DataFrame({"score": scores, "passages": spans})

    return judge(F.coalesce(text, F.lit("")))
