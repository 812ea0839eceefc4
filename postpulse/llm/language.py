"""Language identification: averaged embeddings of hashed subwords under a linear softmax."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.texts import bounded_sample

BUCKETS = 1 << 14
DIMENSIONS = 16
UNKNOWN = "und"
# Whether each code point is a letter; all others only separate words.
IS_LETTER = np.fromiter((chr(code).isalpha() for code in range(0x110000)), bool)
MARK = ord("<")


def subword_counts(text: str | None) -> np.ndarray:
    """How many subwords of a text fall into each bucket; all zero for a text without letters.

    Subwords are the runs of two to four characters in a word with a mark at both ends.
    """
    letters = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le"), "<u4")
    is_letter = IS_LETTER[letters]
    letters = np.where(is_letter, letters, np.uint32(MARK))
    whole = {
        2: is_letter[:-1] | is_letter[1:],
        3: is_letter[1:-1],
        4: is_letter[1:-2] & is_letter[2:-1],
    }
    counts, runs = np.zeros(BUCKETS, np.int64), letters
    for length, inside_word in whole.items():
        runs = runs[:-1] * np.uint32(0x01000193) ^ letters[length - 1 :]
        buckets = (runs * np.uint32(0x9E3779B1) >> np.uint32(16)) % np.uint32(BUCKETS)
        counts += np.bincount(buckets[inside_word], minlength=BUCKETS)
    return counts


def _features(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each text as its buckets and their shares: at most one entry for each bucket, however long the text."""
    for frame in frames:
        rows = []
        for row_id, text, lang in zip(frame["doc_id"], frame["text"], frame["lang"]):
            counts = subword_counts(text)
            used = np.flatnonzero(counts)
            if len(used):
                rows.append((row_id, lang, used.tolist(), (counts[used] / counts.sum()).tolist()))
        yield pd.DataFrame(rows, columns=["doc_id", "lang", "buckets", "shares"])


@dataclass
class LanguageModel:
    """``scores`` holds each bucket's part in every language's logit, already divided by the temperature."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    least_score: float


def train(rows: list, epochs: int = 6, rate: float = 8.0, seed: int = 5) -> LanguageModel:
    """Fit embeddings and softmax by stochastic gradient descent on (language, buckets, shares) rows.

    A fifth of the rows is kept back to calibrate: it sets the temperature that makes
    scores match the share of right answers, and the score below which an
    answer is rejected (the lowest hundredth of the right ones).
    """
    languages = sorted({row[0] for row in rows})
    examples = [
        (languages.index(lang), np.asarray(buckets), np.asarray(shares)) for lang, buckets, shares in rows
    ]
    held = examples[::5] if len(examples) >= 50 else examples
    fitted = [e for i, e in enumerate(examples) if i % 5] if len(examples) >= 50 else examples
    random = np.random.default_rng(seed)
    embedding = random.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    weights, bias = random.normal(0, 0.1, (DIMENSIONS, len(languages))), np.zeros(len(languages))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in random.permutation(len(fitted)):
            label, buckets, shares = fitted[i]
            hidden = shares @ embedding[buckets]
            error = _softmax(hidden @ weights + bias)
            error[label] -= 1
            embedding[buckets] -= step * np.outer(shares, weights @ error)
            weights -= 0.1 * step * np.outer(hidden, error)
            bias -= 0.01 * step * error
    scores = embedding @ weights
    labels = np.array([label for label, _, _ in held], int)
    logits = np.array([shares @ scores[buckets] + bias for _, buckets, shares in held])
    logits = logits.reshape(len(held), len(languages))
    of_label = lambda heat: _softmax(logits / heat)[np.arange(len(held)), labels]
    heat = min(np.geomspace(0.25, 8, 21), key=lambda t: -np.log(of_label(t) + 1e-9).sum())
    right = of_label(heat)[logits.argmax(1) == labels] if len(held) else np.zeros(0)
    return LanguageModel(
        languages, scores / heat, bias / heat, float(np.quantile(right, 0.01)) if len(right) else 0.0
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(-1, keepdims=True))
    return raised / raised.sum(-1, keepdims=True)


def learn_languages(docs: DataFrame, rows: int = 3_000) -> LanguageModel:
    """Train on at most ``rows`` documents with a known ``lang``; the driver gets bucket shares, no texts."""
    known = docs.where("lang is not null and text is not null and doc_id is not null")
    sample = bounded_sample(known.select("doc_id"), "doc_id", rows)
    features = known.select("doc_id", "text", "lang").join(sample, "doc_id", "left_semi")
    collected = features.mapInPandas(
        _features, "doc_id long, lang string, buckets array<int>, shares array<double>"
    ).collect()
    collected.sort(key=lambda r: (zlib.crc32(str(r["doc_id"]).encode()), r["doc_id"]))
    return train([(r["lang"], r["buckets"], r["shares"]) for r in collected])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` (its probability) and ``accepted`` (false below the calibrated least score).

    Every word of a text counts. A text without letters, or a null one, is
    'und' with score 0, and so is every text if the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        model, out = shared.value, []
        for text in texts:
            counts = subword_counts(text)
            if not model.languages or not counts.any():
                out.append((UNKNOWN, 0.0, False))
                continue
            chances = _softmax(counts @ model.scores / counts.sum() + model.bias)
            best = int(chances.argmax())
            out.append((model.languages[best], float(chances[best]), bool(chances[best] >= model.least_score)))
        return pd.DataFrame(out, columns=["lang_pred", "score", "accepted"])

    return docs.withColumn("language", predict("text")).select(
        *(c for c in docs.columns if c not in ("lang_pred", "score", "accepted")), "language.*"
    )
