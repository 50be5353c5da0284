"""Encoding whole texts with a tokenizer file, each distinct word once per worker."""

from __future__ import annotations

import json
from array import array
from functools import lru_cache
from itertools import islice

import numpy as np
from tokenizers import Tokenizer

#: Distinct words a worker remembers (about 170 bytes each); beyond it only the first fifth
#: stays, where most frequent words are, and the rest is filled anew.
REMEMBERED = 1_500_000


def byte_letters() -> dict[int, str]:
    """How byte-level vocabularies write each byte: printable ones as themselves, the rest from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = (b for b in range(256) if b not in plain)
    return {b: chr(b) for b in plain} | {b: chr(0x100 + i) for i, b in enumerate(rest)}


class TextEncoder:
    """Token ids of texts, equal to ``Tokenizer.encode(text, add_special_tokens=False)``.

    Byte-pair tokenizers cut a text into words first and merge inside each word, so the
    ids of a text are those of its words in a row.  Where white space ends a word, the
    words are looked up in ``known``, which fills as they come; any other tokenizer file
    encodes each text directly.
    """

    def __init__(self, definition: str, remembered: int = REMEMBERED):
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.spaces = self._spaces(json.loads(definition))
        self.letters = byte_letters()
        self.gap = self.letters[0x20]
        self.marks = {c: [t.id for t in self.model.tokenize(self.letters[ord(c)])] for c in ".,\n"} | {"": []}
        self.known: dict[str, bytes] = {}
        self.remembered = remembered

    @staticmethod
    def _spaces(definition: dict) -> str | None:
        """'dropped', 'leading' (a space belongs to the word after it) or None (unknown)."""
        before, split = definition.get("normalizer"), definition.get("pre_tokenizer") or {}
        if any(t["lstrip"] or t["rstrip"] or t["content"].split() != [t["content"]] for t in definition["added_tokens"]):
            return None
        if before is None and split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]:
            return "leading"
        steps = [s["type"] for s in (before or {}).get("normalizers", [])]
        cuts = [(s["type"], s.get("behavior"), s.get("invert")) for s in split.get("pretokenizers", [])]
        if steps == ["NFC", "Replace", "Lowercase"] and cuts[:1] == [("Split", "Removed", True)] and len(cuts) == 2:
            return "dropped"
        return None

    def _learn(self, word: str) -> bytes:
        if (ids := self.known.get(word)) is None:
            ids = self.known[word] = array("I", self._word(word)).tobytes()
        return ids

    def _word(self, word: str) -> list[int]:
        """Ids of one word; with leading spaces, a key stands for itself after a space, and after NUL for itself alone."""
        lead = ""
        if self.spaces == "leading":
            if word[:1] == "\0":
                return self.tokenizer.encode(word[1:], add_special_tokens=False).ids
            lead = self.gap
        head, tail = (word[:-1], word[-1]) if word[-1:] in (".", ",") else (word, "")
        line = bool(lead) and head[:1] == "\n"  # a line break before a word stands alone
        if line:
            head = head[1:]
        if head.isalpha() and (head.isascii() or max(head) < "Ā"):  # letters that keep their composition and case rules
            if not lead:
                head = head.lower()
            if not head.isascii():
                head = head.encode().decode("latin-1").translate(self.letters)
            ids = [t.id for t in self.model.tokenize(head if line else lead + head)]
            return [*self.marks["\n" * line], *ids, *self.marks[tail]]
        plain = word if not lead or line else " " + word
        return self.tokenizer.encode(plain, add_special_tokens=False).ids

    def _words(self, text: str) -> list[str] | None:
        """The keys of a text's words, or None if it has to be encoded in one piece."""
        if self.spaces is None or any(c in text for c in "\0\x1c\x1d\x1e\x1f"):
            return None
        if self.spaces == "dropped":
            return text.split()
        words = text.replace("\n", " \n").split(" ")
        # a space or line break that touches other white space is not a word's own
        if "" in words or "\n" in words or len(text.split()) != len(words):
            return None
        words[0] = "\0" + words[0]
        return words

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of the whole text as unsigned 32-bit integers; none for a null or empty text."""
        if not text:
            return np.zeros(0, np.uint32)
        words = self._words(text)
        if words is None:
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        if len(self.known) > self.remembered:
            self.known = dict(islice(self.known.items(), self.remembered // 5))
        ids = list(map(self.known.get, words))
        if None in ids:
            ids = [self._learn(w) if i is None else i for w, i in zip(words, ids)]
        return np.frombuffer(b"".join(ids), np.uint32)


@lru_cache(maxsize=2)
def text_encoder(definition: str, remembered: int = REMEMBERED) -> TextEncoder:
    """The worker's encoder for a tokenizer file's content."""
    return TextEncoder(definition, remembered)
