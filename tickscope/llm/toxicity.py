"""Toxicity scores from a weighted lexicon.

Texts are folded first: lower case, accents dropped, look-alike letters and
digits replaced by the letters they imitate, everything else turned into
single spaces. An Aho-Corasick automaton then finds every lexicon entry. An
entry is the start of a word, or a word or phrase with its end. Where several
toxic entries begin at one place the longest decides, and none counts inside an
exception: a longer harmless word or a phrase. The summed weight is set against
the text's number of words by a logistic curve.

The lexicon is learned from labelled documents: word starts that toxic
documents hold far more often than others, and then, around the places where
they occur, the longer words and the phrases of two words that turn out
harmless.

Results: null and empty texts, and texts without a letter, get the score of a
text without any match. Without labelled rows of both kinds the lexicon is
empty and every score is 0.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickscope.llm.labelled import labelled_documents

# Labelled documents the lexicon is learned from, per label.
TRAINING_ROWS_PER_LABEL = 4_000
# Lengths of the word starts that may become entries.
START_LENGTHS = range(3, 11)
# Least likelihood-ratio statistic of an entry; random word starts stay below it.
LEAST_EVIDENCE = 30.0
# Clean documents an exception must occur in, and its least statistic against the lowest toxic share of an entry.
EXCEPTION_DOCUMENTS = 3
EXCEPTION_EVIDENCE = 4.0

# Digits and signs that stand in for letters.
STAND_INS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
# Cyrillic and Greek letters that look like Latin ones.
LOOK_ALIKES = dict(zip("абвеёзикмнорсстухіјѕԁԛԝаαβεικνορτυχω", "abbee3ukmhopcctyxijsdqwaabeiknoptuxw", strict=True))


class Folding(dict):
    """What each character, by code point, is matched as; worked out when first met."""

    def __missing__(self, code: int) -> str:
        letter = chr(code)
        if unicodedata.category(letter) == "Cf" or "\ufe00" <= letter <= "\ufe0f" or "\u0300" <= letter < "\u0370":
            folded = ""  # joiners, soft hyphens and accents can't split a word
        elif unicodedata.category(letter)[0] == "M":
            folded = letter
        else:
            parts = unicodedata.normalize("NFKD", unicodedata.normalize("NFKD", letter).lower())
            plain = unicodedata.normalize("NFC", "".join(c for c in parts if not "\u0300" <= c < "\u0370"))
            plain = "".join(STAND_INS.get(c, LOOK_ALIKES.get(c, c)) for c in plain)
            folded = "".join(c if c.isalpha() or unicodedata.category(c)[0] == "M" else " " for c in plain) or " "
        self[code] = folded
        return folded


FOLDING = Folding()


def fold(text: str | None) -> str:
    """The text's words as entries are matched against them, with one space around each."""
    return f" {' '.join((text or '').translate(FOLDING).split())} "


@dataclass(frozen=True)
class ToxicityModel:
    """Entries (each begins with a space) with weights, and the curve over weight and length."""

    entries: tuple[tuple[str, float], ...] = ()
    curve: tuple[float, ...] = field(default=(-50.0, 0.0, 0.0, 0.0))

    def with_phrases(self, phrases: Iterable[str], weight: float = 0.0) -> ToxicityModel:
        """The model with more phrases; at weight 0 they are exceptions."""
        more = {f" {' '.join(fold(p).split())} ": weight for p in phrases}
        return ToxicityModel(tuple({**dict(self.entries), **more}.items()), self.curve)


@lru_cache(maxsize=4)
def _automaton(entries: tuple[tuple[str, float], ...]):
    found = ahocorasick.Automaton()
    for entry, weight in entries:
        found.add_word(entry, (len(entry), weight))
    found.make_automaton()
    return found


def match_weight(entries: tuple[tuple[str, float], ...], folded: str) -> float:
    """Summed weight of the longest toxic entry at each place, but for those inside an exception."""
    if not entries:
        return 0.0
    toxic: dict[int, tuple[int, float]] = {}
    harmless: dict[int, int] = {}
    for end, (length, weight) in _automaton(entries).iter(folded):
        start = end - length
        if weight == 0:
            harmless[start] = max(end, harmless.get(start, 0))
        elif end > toxic.get(start, (-1, 0))[0]:
            toxic[start] = (end, weight)
    total, reach = 0.0, -1  # reach: the furthest end of an exception that began so far
    for start in sorted(toxic.keys() | harmless.keys()) if harmless else toxic:
        reach = max(reach, harmless.get(start, -1))
        end, weight = toxic.get(start, (-1, 0.0))
        if end > reach:
            total += weight
    return total


def _signals(weight: np.ndarray, words: np.ndarray) -> np.ndarray:
    hit = (weight > 0).astype(float)
    weight = np.log1p(np.maximum(weight, 0))
    return np.column_stack([np.ones(len(weight)), hit, weight, -hit * np.log1p(words)])


def _measure(entries: tuple, texts: Iterable[str | None]) -> np.ndarray:
    rows = []
    for text in texts:
        folded = fold(text)
        rows.append((match_weight(entries, folded), len(folded.split())))
    measured = np.array(rows, float).reshape(-1, 2)
    return _signals(measured[:, 0], measured[:, 1])


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """A column of scores from 0 to 1; higher means more likely toxic."""

    @F.pandas_udf("double")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series(1 / (1 + np.exp(-np.clip(_measure(model.entries, texts) @ np.array(model.curve), -500, 500))))

    return run(text)


def _starts(word: str) -> Iterator[str]:
    """The starts of a word that may be entries, and the word with its end."""
    yield from (f" {word[:n]}" for n in START_LENGTHS if n <= len(word))
    yield f" {word} "


def _longer_forms(words: list[str], entries: frozenset[str]) -> Iterator[str]:
    """Around each word that an entry matches: its longer starts, and its phrases with either neighbour."""
    hits = {w for w in set(words) if not entries.isdisjoint(_starts(w))}
    for word in hits:
        forms = list(_starts(word))
        yield from forms[next(i for i, f in enumerate(forms) if f in entries) + 1 :]
    for left, right in pairwise(words):
        if left in hits or right in hits:
            yield f" {left} {right} "


def _count_terms(rows: DataFrame, terms_of: Callable[[list[str]], Iterable[str]]) -> DataFrame:
    """Documents of either label that hold each term: term, toxic, clean, both."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        toxic, clean = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"], strict=True):
                (toxic if label else clean).update(set(terms_of(fold(text).split())))
        terms = list(toxic.keys() | clean.keys())
        for k in range(0, len(terms), 50_000):
            part = terms[k : k + 50_000]
            yield pd.DataFrame({"term": part, "toxic": [toxic[t] for t in part], "clean": [clean[t] for t in part]})

    counts = rows.mapInPandas(count, "term string, toxic long, clean long").groupBy("term")
    return counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).withColumn("both", F.expr("toxic + clean"))


def _evidence(toxic_share: float) -> Column:
    """Likelihood-ratio statistic of a term's counts against a share of toxic documents."""

    def surplus(n: Column, expected: Column) -> Column:
        return F.when(n > 0, n * F.log(n / expected)).otherwise(0.0)

    return 2 * (surplus(F.col("toxic"), F.col("both") * toxic_share) + surplus(F.col("clean"), F.col("both") * (1 - toxic_share)))


def _log_odds(toxic: float, clean: float, all_toxic: int, all_clean: int) -> float:
    return float(np.log((toxic + 0.5) / (all_toxic + 1)) - np.log((clean + 0.5) / (all_clean + 1)))


def learn_lexicon(rows: DataFrame, all_toxic: int, all_clean: int) -> tuple[tuple[str, float], ...]:
    """Entries from labelled texts (columns text, label 0 or 1).

    Every term with enough evidence is kept. As a term needs several documents
    for that, the size of the sample bounds their number.
    """
    share = all_toxic / (all_toxic + all_clean)
    counts = _count_terms(rows, lambda words: (s for w in set(words) for s in _starts(w)))
    evidence = _evidence(share)
    least_share = 3 * share / (1 + 2 * share)  # of toxic documents among those that hold an entry
    strong = counts.where((F.col("toxic") > F.col("both") * least_share) & (evidence >= LEAST_EVIDENCE))
    found = strong.orderBy(F.floor(evidence).desc(), F.length("term").desc(), "term").collect()

    # Of entries that start with one another, only the one with the most evidence stays.
    lexicon: dict[str, float] = {}
    taken: set[str] = set()  # every start of an entry in the lexicon
    for term, toxic, clean, _ in found:
        starts = {term[:n] for n in range(2, len(term) + 1)}
        if term not in taken and not starts & lexicon.keys():
            lexicon[term] = _log_odds(toxic, clean, all_toxic, all_clean)
            taken |= starts
    if lexicon:
        entries = frozenset(lexicon)
        longer = _count_terms(rows, lambda words: _longer_forms(words, entries))
        cleaner = F.col("clean") * share > F.col("toxic") * (1 - share)
        sure = (F.col("clean") >= EXCEPTION_DOCUMENTS) & (_evidence(least_share) >= EXCEPTION_EVIDENCE)
        lexicon |= {term: 0.0 for term, *_ in longer.where(cleaner & sure).collect()}
    return tuple(sorted(lexicon.items()))


def _fit_curve(signals: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, ...]:
    """Ridge-penalised logistic regression on weighted rows by Newton's method."""
    weights = weights / weights.mean()  # so that the penalty counts as much in any sample
    w = np.zeros(signals.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(signals @ w, -500, 500)))
        slope = signals.T @ (weights * (labels - p)) - 0.01 * w
        bend = (signals * (weights * p * (1 - p))[:, None]).T @ signals + 0.01 * np.eye(len(w))
        w += np.linalg.solve(bend, slope)
    return tuple(map(float, w))


def fit_toxicity(documents: DataFrame, labels: DataFrame, per_label: int = TRAINING_ROWS_PER_LABEL) -> ToxicityModel:
    """Learn a model from at most about ``per_label`` labelled documents of each kind.

    The lexicon compares rates within each kind; the curve weighs the kinds by
    their true shares.

    ``labels`` holds doc_id and toxic (0 or 1).
    """
    rows = labelled_documents(documents, labels, "toxic", per_label)
    sizes = dict(rows.groupBy("label").count().collect())
    if not sizes.get(1) or not sizes.get(0):
        return ToxicityModel()
    entries = learn_lexicon(rows, sizes[1], sizes[0])

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            signals = pd.DataFrame(_measure(entries, batch["text"]), columns=["a", "b", "c", "d"])
            yield signals.assign(label=batch["label"].to_numpy(), weight=batch["weight"].to_numpy())

    measured = rows.mapInPandas(measure, "a double, b double, c double, d double, label int, weight double").toPandas()
    return ToxicityModel(entries, _fit_curve(measured[["a", "b", "c", "d"]].to_numpy(), measured["label"].to_numpy(), measured["weight"].to_numpy()))
