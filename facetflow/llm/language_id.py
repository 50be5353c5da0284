"""Language identification with interpolated Kneser-Ney character models.

One model for each language gives the probability of a letter after the four before it,
within a word.  Models are sorted arrays of packed letter groups that tasks search by
bisection.  A text gets the language whose model needs the fewest bits per letter; texts
that need more than the language's own training texts nearly ever do are rejected.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetflow.llm.storage import Scratch

ORDER = 5
BITS = 12  # a letter's code; codes above it are folded
#: A text is rejected above this share of the bits per letter that 999 in 1000 training texts need.
TOLERANCE = 1.5
#: Distinct words a worker remembers.
REMEMBERED = 1_000_000
WORDS = re.compile(r"[^\W\d_]+").findall
UNKNOWN = "und"


def letter_words(text: str) -> list[str]:
    """The lower-case runs of letters in a text; fractions and other number signs are no letters."""
    found = WORDS(text.lower())
    if not found or "".join(found).isalpha():
        return found
    return "".join([c if c.isalpha() else " " for c in " ".join(found)]).split()


def letter_groups(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Packed groups of each letter (and the word's end) with those before it, and each word's first group."""
    pad = " " * (ORDER - 1)
    codes = np.frombuffer("".join([f"{pad}{w} " for w in words]).encode("utf-32-le"), np.uint32).astype(np.int64)
    codes = np.where(codes < 1 << BITS, codes, codes * 2654435761 >> 7 & (1 << BITS) - 1)
    packed = np.zeros(len(codes) - ORDER + 1, np.int64)
    for i in range(ORDER):
        packed |= codes[i : i + len(packed)] << BITS * (ORDER - 1 - i)
    sizes = np.array([len(w) + 1 for w in words])
    first = np.cumsum(sizes) - sizes
    return packed[np.repeat(np.arange(len(words)) * (ORDER - 1), sizes) + np.arange(sizes.sum())], first


def count_groups(docs: DataFrame) -> DataFrame:
    """Rows (lang, letters, n): how often each letter group occurs in each language's texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, Counter] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, counts in words.items():
                packed, first = letter_groups(list(counts))
                weights = np.repeat(np.fromiter(counts.values(), np.int64), np.diff(np.append(first, len(packed))))
                groups, place = np.unique(packed, return_inverse=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(groups)), pa.array(groups), pa.array(np.bincount(place, weights).astype(np.int64))], ["lang", "letters", "n"])
            words.clear()

        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1)):
                if found := letter_words(text.as_py()):
                    words.setdefault(lang.as_py(), Counter()).update(found)
                    if sum(map(len, words.values())) > REMEMBERED:
                        yield from flush()
        yield from flush()

    counted = docs.where("lang is not null and text is not null").select("lang", "text").mapInArrow(run, "lang string, letters long, n long")
    return counted.groupBy("lang", "letters").agg(F.sum("n").alias("n"))


@dataclass
class Level:
    """Letter groups of one length with their discounted probability, and each context's weight for the shorter ones."""

    groups: np.ndarray
    chances: np.ndarray
    contexts: np.ndarray
    weights: np.ndarray


class CharacterModel:
    """Interpolated Kneser-Ney over letter groups of one language."""

    def __init__(self, groups: np.ndarray, counts: np.ndarray):
        self.levels: list[Level] = []
        self.letters = len(np.unique(groups & (1 << BITS) - 1)) + 1  # and one for all unseen
        for size in range(ORDER, 0, -1):
            once, twice = (counts == 1).sum(), (counts == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            contexts, place = np.unique(groups >> BITS, return_inverse=True)
            totals, kinds = np.bincount(place, counts), np.bincount(place)
            self.levels.append(Level(groups, (counts - discount) / totals[place], contexts, discount * kinds / totals))
            # a shorter group counts once for each letter that comes before it
            groups, counts = np.unique(groups & (1 << BITS * (size - 1)) - 1, return_counts=True)
        self.levels.reverse()

    def bits(self, packed: np.ndarray) -> np.ndarray:
        """Bits that each letter needs after those before it."""
        chance = np.full(len(packed), 1 / self.letters)
        for size, level in enumerate(self.levels, 1):
            group = packed & (1 << BITS * size) - 1
            at = np.minimum(np.searchsorted(level.contexts, group >> BITS), len(level.contexts) - 1)
            known = level.contexts[at] == group >> BITS
            chance = np.where(known, level.weights[at] * chance, chance)
            at = np.minimum(np.searchsorted(level.groups, group), len(level.groups) - 1)
            chance += np.where(level.groups[at] == group, level.chances[at], 0)
        return -np.log2(chance)


class Languages:
    """A model for each language, and the bits per letter above which a text is rejected."""

    def __init__(self, names: list[str], models: list[CharacterModel]):
        self.names, self.models = names, models
        self.limits: dict[str, float] = {}
        # what each model needs for every group that any of them knows, so that one search serves all
        self.groups = np.unique(np.concatenate([m.levels[-1].groups for m in models])) if models else np.zeros(0, np.int64)
        self.needs = self._from_models(self.groups)

    def _from_models(self, packed: np.ndarray) -> np.ndarray:
        return np.array([m.bits(packed) for m in self.models], np.float32).reshape(len(self.models), len(packed)).T

    def bits(self, packed: np.ndarray) -> np.ndarray:
        """Bits that each letter needs (rows) in each language (columns)."""
        at = np.minimum(np.searchsorted(self.groups, packed), len(self.groups) - 1)
        needs, new = self.needs[at], self.groups[at] != packed
        if new.any():
            needs[new] = self._from_models(packed[new])
        return needs


def fit_models(docs: DataFrame) -> Languages:
    """A model for each language, from the rows of ``docs`` with a text and a lang; none rejects a text yet.

    The models keep every letter group of the texts and are sent to every task whole, about
    100 bytes a group.
    """
    table = count_groups(docs).orderBy("lang", "letters").toArrow().to_pandas()
    names = sorted(table["lang"].unique())
    models = [CharacterModel(g["letters"].to_numpy(), g["n"].to_numpy()) for _, g in table.groupby("lang", sort=True)]
    return Languages(names, models)


def highest_bits(found: DataFrame) -> DataFrame:
    """Rows (lang_pred, most): the bits per letter above which a text of each language is rejected.

    ``found`` has the lang, lang_pred and bits of the texts that the models learned from.
    """
    own = found.where("lang = lang_pred").groupBy("lang_pred")
    return own.agg((F.percentile_approx("bits", 0.999, 10_000) * TOLERANCE).alias("most"))


def train(docs: DataFrame) -> Languages:
    """Models from the rows of ``docs`` with a text and a lang; rejection is set from the same rows."""
    languages = fit_models(docs)
    limits = highest_bits(identify(docs.where("lang is not null"), languages, keep=("lang",))).collect()
    languages.limits = {r.lang_pred: r.most for r in limits}
    return languages


def identify(docs: DataFrame, languages: Languages, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row for each row of ``docs``: the ``keep`` columns, lang_pred, score, bits, rejected.

    ``score`` is the share of the chosen language among all, from the bits per letter of
    the whole text.  A text that is null or has no letter is ``und`` with score 0 and
    rejected.  Ties go to the first language by name; without any model all is ``und``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(languages)
    kinds = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, limits, places = shared.value.names, shared.value.limits, {}
        needed, filled = np.zeros((1 << 16, len(names) + 1)), 0
        for batch in batches:
            found = []
            for text in batch.column(len(keep)):
                words = letter_words(text.as_py()) if text.is_valid and names else []
                if not words:
                    found.append((UNKNOWN, 0.0, None, True))
                    continue
                new = list({w for w in words if w not in places})
                if new and len(places) > REMEMBERED:
                    places, filled, new = {}, 0, list(set(words))
                if new:
                    while filled + len(new) > len(needed):
                        needed = np.concatenate((needed, np.zeros_like(needed)))
                    packed, first = letter_groups(new)
                    needed[filled : filled + len(new), :-1] = np.add.reduceat(shared.value.bits(packed), first, axis=0)
                    needed[filled : filled + len(new), -1] = np.diff(np.append(first, len(packed)))
                    places.update(zip(new, range(filled, filled + len(new))))
                    filled += len(new)
                *total, letters = needed[np.fromiter(map(places.__getitem__, words), np.int64, len(words))].sum(axis=0)
                each = np.array(total) / letters
                best = int(np.argmin(each))
                share = 1 / np.exp2(-(each - each[best]) * min(letters, 50)).sum()
                found.append((names[best], float(share), float(each[best]), bool(each[best] > limits.get(names[best], np.inf))))
            columns = [pa.array(c, t) for c, t in zip(zip(*found), (pa.string(), pa.float64(), pa.float64(), pa.bool_()))]
            if found:
                yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], *columns], [*keep, "lang_pred", "score", "bits", "rejected"])

    return docs.select(*keep, "text").mapInArrow(run, f"{kinds}, lang_pred string, score double, bits double, rejected boolean")


def drop_rejected(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is in a language of the table; it learns from their lang column."""
    found = Scratch(docs.sparkSession, "language-id").keep(identify(docs, fit_models(docs), keep=("doc_id", "lang")))
    rejected = found.join(F.broadcast(highest_bits(found)), "lang_pred", "left").where("rejected or bits > most")
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
