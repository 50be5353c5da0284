"""Toxicity by multiple-instance learning: labels for documents, scores for sentences.

A document is toxic if any of its sentences is.  Sentence probabilities are joined by
noisy-or, so labels of whole documents teach which sentences, and which of their words,
are to blame.  Sentences with the same telling words are the same evidence and count once
in a text; many plain sentences thus say no more than one, however long the text is.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a model is fitted on, chosen by hash, and characters after which no further text is taken.
SAMPLE = 8_000
CHARACTERS = 240_000_000
#: A word gets a weight if it is in this many more toxic documents than its share of all
#: would explain: a fixed number, and standard deviations of what chance gives.
BEYOND_CHANCE = (2, 3)
STEPS = 400
#: How much worse it is to miss a toxic document than to blame a clean one.
MISSED = 2
#: Letters of the stems that stand for a word besides itself, so that its inflected forms count together.
STEMS = (4, 5, 6)
SENTENCES = re.compile(r"[.!?\n]+").split
WORDS = re.compile(r"[^\W\d_]+").findall


def features(word: str) -> tuple[str, ...]:
    """A word and its stems."""
    return (word, *[word[:n] + "-" for n in STEMS if len(word) >= n])


def evidence(text: str, telling: Container[str]) -> dict[tuple[str, ...], int]:
    """The different groups of telling words and stems that sentences hold, each with the first such sentence."""
    found = {}
    for at, part in enumerate(SENTENCES(text.lower())):
        found.setdefault(tuple(sorted([f for w in set(WORDS(part)) for f in features(w) if f in telling])), at)
    return found


@dataclass
class ToxicityModel:
    """Log-odds of a sentence: ``bias`` plus the weights of its different words and their stems."""

    bias: float
    weights: dict[str, float]

    def judge(self, text: str) -> tuple[float, int]:
        """The probability of a text to be toxic, and the number of the sentence most likely to be so."""
        found = evidence(text, self.weights)
        telling = np.array([sum(map(self.weights.__getitem__, group)) for group in found])
        none = np.zeros(len(found), np.int64)
        return float(-np.expm1(log_clean(self.bias, telling, none, 1)[0][0])), list(found.values())[int(np.argmax(telling))]


def chance_of(odds: np.ndarray | float) -> np.ndarray:
    return np.minimum(1 / (1 + np.exp(-np.clip(odds, -30, 30))), 1 - 1e-12)


def log_clean(bias: float, telling: np.ndarray, document: np.ndarray, documents: int) -> tuple[np.ndarray, np.ndarray]:
    """Noisy-or: the log of each document's chance that none of its sentences is toxic.

    What a plain sentence has anyway (``bias``) counts once in a document.  Sentences whose
    words speak for toxicity (``telling`` above 0) add what they have beyond that.  The second
    value holds the chances of those sentences, 0 for the others.
    """
    plain, chance = np.log1p(-chance_of(bias)), np.where(telling > 0, chance_of(telling + bias), 0.0)
    beyond = np.where(telling > 0, np.log1p(-chance) - plain, 0.0)
    return plain + np.bincount(document, beyond, documents), chance


def fit(texts: list[str], toxic: np.ndarray) -> ToxicityModel:
    """Fit word weights to the labels of whole texts, by full-batch gradient steps."""
    share = float(toxic.mean()) if len(toxic) else 0.0
    spread, harmful = Counter(), Counter()
    for text, label in zip(texts, toxic):
        found = {f for w in set(WORDS(text.lower())) for f in features(w)}
        spread.update(found)
        if label:
            harmful.update(found)
    least, deviations = BEYOND_CHANCE
    telling = (w for w, n in harmful.items() if n - spread[w] * share > least + deviations * (spread[w] * share * (1 - share)) ** 0.5)
    places = {w: i for i, w in enumerate(sorted(telling))}
    words, sentence, document, count = [], [], [], 0
    for at, text in enumerate(texts):
        for group in evidence(text, places):
            words.extend(map(places.__getitem__, group))
            sentence.extend([count] * len(group))
            document.append(at)
            count += 1
    words, sentence, document = (np.array(x, np.int64) for x in (words, sentence, document))
    each = count / max(1, len(texts))
    bias = float(np.log(max(share, 1e-3) / max(1.0, each)))  # a low start
    if not 0 < share < 1 or not places:
        return ToxicityModel(bias if share < 1 else 0.0, {})
    # Adam, with a small pull towards zero
    values, mean, square = np.zeros(len(places) + 1), np.zeros(len(places) + 1), np.zeros(len(places) + 1)
    values[:-1], values[-1] = 0.1, bias  # words count only above 0
    for step in range(1, STEPS + 1):
        log_free, chance = log_clean(values[-1], np.bincount(sentence, values[words], count), document, len(texts))
        clean, plain = np.exp(log_free), chance_of(values[-1])
        pull = np.where(toxic, -MISSED * clean / np.maximum(1 - clean, 1e-9), 1.0)
        own = pull[document] * chance
        shared = pull.sum() * plain + (pull[document] * np.where(chance > 0, chance - plain, 0.0)).sum()
        slope = np.append(np.bincount(words, own[sentence], len(places)), shared) / len(texts)
        slope[:-1] += 1e-5 * values[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        values -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return ToxicityModel(float(values[-1]), {w: float(values[i]) for w, i in places.items()})


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, characters: int = CHARACTERS) -> ToxicityModel:
    """Fit a model on at most ``sample`` labelled texts, whatever their length.

    The sample is chosen by a hash of doc_id, so that the same tables give the same model;
    it ends early with the text that brings it to ``characters``.  Rows with a null label
    or text are left out; without both labels every text scores low.
    """
    chosen = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic").distinct()
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample)
    texts = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    sizes = texts.select("doc_id", F.xxhash64("doc_id").alias("hash"), F.char_length("text").alias("size")).toArrow()
    sizes = sizes.sort_by([("hash", "ascending"), ("doc_id", "ascending")])
    total = np.cumsum(sizes["size"].to_numpy(), dtype=np.int64)
    if len(total) and total[-1] > characters:
        last = sizes["hash"][int(np.searchsorted(total, characters))].as_py()
        texts = texts.where(F.xxhash64("doc_id") <= last)
    rows = texts.select("doc_id", "text", "toxic").toArrow().sort_by([("doc_id", "ascending"), ("toxic", "ascending")])
    return fit(rows["text"].to_pylist(), np.array(rows["toxic"].to_pylist(), np.int64) == 1)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row (doc_id, score, sentence) for each row of ``docs``.

    ``score`` is the probability that the text is toxic; a null text counts as empty.
    Repeated rows get the same score, and an empty table gives no rows.
    ``sentence`` is the number, from 0, of the sentence most likely to be so.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.judge(t.as_py() or "") for t in batch.column(1)]
            columns = [pa.array([f[i] for f in found], t) for i, t in enumerate((pa.float64(), pa.int32()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "score", "sentence"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {ids}, score double, sentence int")
