"""Toxicity by a weighted pattern grammar over clauses.

Five small transducers read a clause word by word: insult, threat, target,
negation and reported speech. Their composition labels each clause that holds an insult or a
threat, and a text's score is a logistic function of its labelled clauses. The
insults themselves, and all weights, are learned from labelled texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.texts import bounded_sample

WORD = re.compile(r"[^\W\d_]+")
CLAUSE_MARKS = ".!?;:\n"
CLAUSE_END = re.compile(f"[{CLAUSE_MARKS}]")

# Function words of English, German, French and Spanish that the transducers know.
TARGETS = frozenset("you your yours u they them he she du dich dein ihr euch sie tu toi ton vous il elle tú te eres usted él ella".split())
NEGATIONS = frozenset("not no never nobody isn aren don nicht kein keine nie pas jamais aucun nunca jamás ningún".split())
REPORTS = frozenset("said says say called calls wrote told quoted sagte sagt nannte dit disait appelle dijo dice llamó".split())
THREATS = "kill hurt destroy beat stab shoot töten schlagen zerstören tuer frapper détruire matar golpear destruir".split()
STEMS = (4, 5, 6, 8)

PATTERNS = [*product(("insult", "threat"), (False, True), (False, True), (False, True))]


def clause_patterns(words: list[str], hits: set[str]) -> Iterator[tuple[str, bool, bool, bool]]:
    """Run the composed transducers over a clause: each word of ``hits`` in it, with target, negation and report.

    These have two states each. A negation or a report
    counts only before the insult or threat, a target on either side.
    """
    target = not TARGETS.isdisjoint(words)
    negated = reported = False
    for word in words:
        if word in hits:
            yield word, target, negated, reported
        negated |= word in NEGATIONS
        reported |= word in REPORTS


@dataclass
class Grammar:
    """``insults`` maps words, and stems marked by '*', to weights."""

    insults: dict[str, float] = field(default_factory=dict)
    weights: list[float] = field(default_factory=lambda: [0.0] * len(PATTERNS))
    bias: float = -3.0

    def __post_init__(self) -> None:
        terms = sorted([*self.insults, *(t for t in THREATS if t not in self.insults)], key=len, reverse=True)
        parts = [re.escape(t[:-1]) + r"[^\W\d_]*" if t[-1] == "*" else re.escape(t) for t in terms]
        self.matcher = re.compile(r"(?<![^\W\d_])(?:" + "|".join(parts) + r")(?![^\W\d_])")
        self.stems = {t[:-1]: w for t, w in self.insults.items() if t[-1] == "*"}

    def weight(self, word: str) -> float:
        if word in self.insults:
            return self.insults[word]
        return max((self.stems[word[:n]] for n in STEMS if word[:n] in self.stems), default=0.0)

    def clauses(self, text: str | None) -> list[float]:
        """For each pattern, the summed weight of the text's clauses that match it."""
        found = [0.0] * len(PATTERNS)
        text = (text or "").lower()
        matches = [*self.matcher.finditer(text)]
        hits, end = {match[0] for match in matches}, 0
        for match in matches:
            if match.start() < end:
                continue  # read with its clause
            start = 1 + max(text.rfind(mark, end, match.start()) for mark in CLAUSE_MARKS)
            closing = CLAUSE_END.search(text, match.end())
            end = closing.start() if closing else len(text)
            for word, *states in clause_patterns(WORD.findall(text, start, end), hits):
                weight = self.weight(word)
                # A threatening verb threatens only with someone to suffer it.
                if weight or states[0]:
                    found[PATTERNS.index(("insult" if weight else "threat", *states))] += weight or 1.0
        return found

    def score(self, text: str | None) -> float:
        total = self.bias + sum(w * math.log1p(c) for w, c in zip(self.weights, self.clauses(text)) if c)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, total))))


def _terms(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Count the texts of either label that hold each word or stem."""
    for frame in frames:
        toxic, clean = Counter(), Counter()
        for text, label in zip(frame["text"], frame["toxic"]):
            words = set(WORD.findall((text or "").lower()))
            stems = {f"{w[:n]}*" for w in words for n in STEMS if len(w) >= n}
            (toxic if label else clean).update(words | stems)
        terms = [*toxic.keys() | clean.keys()]
        yield pd.DataFrame(
            {"term": terms, "toxic": [toxic[t] for t in terms], "clean": [clean[t] for t in terms]}
        )


def choose_insults(rows: list[tuple[str, int, int]], toxic: int, clean: int, terms: int) -> dict[str, float]:
    """Words and stems that occur in toxic texts far more often than chance allows among ``terms`` tried."""
    share, ranked = toxic / max(1, toxic + clean), []
    for term, t, c in rows:
        rate = t / (t + c)
        if rate > share:
            evidence = t * math.log(rate / share) + (c * math.log((1 - rate) / (1 - share)) if c else 0.0)
            if evidence > math.log(terms) and rate >= 0.8:
                odds = math.log((t + 0.5) / (toxic + 1)) - math.log((c + 0.5) / (clean + 1))
                ranked.append((evidence, term[-1] != "*", len(term), term, odds))
    insults: dict[str, float] = {}
    for _, _, _, term, odds in sorted(ranked, reverse=True):
        if not any(known[-1] == "*" and term.startswith(known[:-1]) for known in insults):
            insults[term] = odds
    return insults


def fit_weights(clauses: np.ndarray, labels: np.ndarray) -> tuple[list[float], float]:
    """Logistic regression of the labels on the clause patterns, kept near a common positive weight."""
    features = np.log1p(clauses)
    prior = np.full(features.shape[1], 2.0)
    weights, bias = prior.copy(), -3.0
    for _ in range(400):
        error = 1 / (1 + np.exp(-np.clip(features @ weights + bias, -30, 30))) - labels
        weights -= 0.5 * (features.T @ error / len(labels) + 0.002 * (weights - prior))
        bias -= 0.5 * error.mean()
    return weights.tolist(), float(bias)


def learn_grammar(docs: DataFrame, labels: DataFrame, rows: int = 12_000) -> Grammar:
    """Learn insults and weights from at most ``rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0). Executors count words and
    label clauses; the driver gets the few telling words and one row of numbers for
    each sampled text. Without labels of both kinds nothing is an insult.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id")
    sample = bounded_sample(known.agg(F.max("toxic").alias("toxic")), "doc_id", rows)
    texts = docs.select("doc_id", "text").join(sample, "doc_id").select("text", "toxic").checkpoint()
    sizes = dict(texts.groupBy("toxic").count().collect())
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return Grammar()
    counted = (
        texts.mapInPandas(_terms, "term string, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where("toxic + clean >= 4")
        .checkpoint()
    )
    telling = counted.where("toxic >= 4 and toxic >= 4 * clean").collect()
    grammar = Grammar(choose_insults([tuple(r) for r in telling], toxic, clean, max(2, counted.count())))

    def label_clauses(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"toxic": frame["toxic"], "found": frame["text"].map(grammar.clauses)})

    seen = texts.mapInPandas(label_clauses, "toxic int, found array<double>").collect()
    weights, bias = fit_weights(np.array([r["found"] for r in seen]), np.array([r["toxic"] for r in seen]))
    return Grammar(grammar.insults, weights, bias)


def score_toxicity(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) for every whole text; null texts count as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(grammar.score, na_action=None).astype("float64")

    return docs.withColumn("score", score("text")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
