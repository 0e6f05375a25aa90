"""Fast exact encoding with public tokenizer files: every distinct word of a batch is encoded once.

Both encoders rest on a property of the tokenizer's split pattern: no token
crosses from a visible character into the white space after it. A text's ids
are therefore its words' ids side by side, and most words repeat.
"""

from __future__ import annotations

import gc
import hashlib
import re
import sys
from array import array
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from types import ModuleType

import numpy as np

KNOWN_WORDS = 800_000
_CUT = re.compile(r"(?<=\S) ")
_RUN = re.compile(r"[\s\x85] ")
# Latin letters, then ASCII symbols. The split pattern cuts between the two and nowhere else; it treats ' and digits
# in other ways. Unicode normalisation leaves these letters alone.
_PARTS = re.compile(r"([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+)([!-&(-/:-@\[-`{-~]*)").fullmatch
# Byte-level vocabularies write a byte that has no visible Latin-1 character as one from 256 up.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b)]
_VISIBLE = {b: 256 + i for i, b in enumerate(_HIDDEN)}


def read_file(path: str) -> str:
    """A tokenizer file's text, read where the job is started and sent along with it."""
    with open(path, encoding="utf-8") as f:
        return f.read()


@contextmanager
def no_collection() -> Iterator[None]:
    """Hold Python's cycle collector back: it would walk the many remembered words again and again and find nothing."""
    was_on = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if was_on:
            gc.enable()


def kept_encoder(kind: type, file_text: str):
    """The encoder of this worker process, made when the first of its tasks asks.

    Spark gives one process many tasks in turn, and most words of a task were
    known to those before it. Only the last encoder is kept. It hangs on a module
    of its own, as this one is sent anew with every task.
    """
    held = vars(sys.modules.setdefault("boardstats_worker", ModuleType("boardstats_worker")))
    name = kind.__name__, hashlib.sha256(file_text.encode()).digest()
    if held.get("name") != name:
        held.update(name=name, encoder=kind(file_text))
    return held["encoder"]


class SpacedWords:
    """Encoder for byte-level BPE whose words carry the space before them."""

    suffix = ""
    before = "\u0120"  # how the vocabulary writes a space

    def __init__(self, file_text: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(file_text)
        self.tokenizer.encode_special_tokens = True  # their names inside a text are ordinary text
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.byte_length = np.zeros(max(vocabulary.values()) + 2, np.int64)
        for token, i in vocabulary.items():
            self.byte_length[i] = len(token.removesuffix(self.suffix) if self.suffix else token)
        self.forget()

    def forget(self) -> None:
        self.known, self.stems, self.tails = {}, {}, {}

    def words(self, text: str) -> list:
        parts = _CUT.split(text) if _RUN.search(text) else text.split(" ")
        return [(parts[0],), *parts[1:]]  # the first one has no space before it

    def whole(self, word) -> str:
        return word[0] if isinstance(word, tuple) else " " + word

    def joins(self, word) -> bool:
        """Whether a word may stand between others in one long text."""
        return isinstance(word, str) and bool(word) and not word[-1].isspace()

    def size(self, whole: str) -> int:
        return len(whole) if whole.isascii() else len(whole.encode())

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def plain(self, word) -> str:
        """The word as text, or nothing when it has no space before it."""
        return word if isinstance(word, str) else ""

    def learn(self, words: Iterable) -> None:
        """Encode new words: letters by the merge rules alone, symbols after them once per kind, others in long texts."""
        merge, known, others = self.tokenizer.model.tokenize, self.known, []
        for word in words:
            parts = _PARTS(self.plain(word))
            if not parts:
                others.append(word)
                continue
            letters, tail = parts.groups()
            ids = self.stems.get(letters)
            if ids is None:
                spelling = letters if letters.isascii() else letters.encode().decode("latin-1").translate(_VISIBLE)
                ids = self.stems[letters] = array("I", [t.id for t in merge(self.before + spelling)]).tobytes()
            if tail:
                if tail not in self.tails:
                    self.tails[tail] = self._encode([tail])[0]
                ids += self.tails[tail]
            known[word] = ids
        self.learn_others(others)

    def learn_others(self, words: list) -> None:
        together = [w for w in words if self.joins(w)]
        apart = [w for w in words if not self.joins(w)]
        for at in range(0, len(together), 4096):
            part = together[at : at + 4096]
            whole = [self.whole(w) for w in part]
            ids = np.array(self.tokenizer.encode_batch_fast(["".join(whole)], add_special_tokens=False)[0].ids, "<u4")
            ends = np.cumsum([self.size(w) for w in whole])
            reached = np.cumsum(self.byte_length[ids])
            cuts = np.searchsorted(reached, ends)
            if len(reached) and cuts[-1] == len(reached) - 1 and (reached[cuts] == ends).all():
                data, cuts = ids.tobytes(), (4 * (cuts + 1)).tolist()
                self.known.update(zip(part, map(data.__getitem__, map(slice, [0, *cuts], cuts)), strict=False))
            else:  # a word changes its length when it is normalised
                apart += part
        self.known.update(zip(apart, self._encode([self.whole(w) for w in apart]), strict=True))

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; a null text has none."""
        with no_collection():
            if len(self.known) > KNOWN_WORDS:
                self.forget()
            cut = [self.words(t) if t else [] for t in texts]
            self.learn(set().union(*cut) - self.known.keys())
            ids = self.known.__getitem__
            return [b"".join(map(ids, words)) for words in cut]


class BareWords(SpacedWords):
    """Encoder for BPE with word ends that drops white space and case."""

    suffix = "</w>"
    before = ""

    def plain(self, word: bytes) -> str:
        return word.decode().lower()

    def words(self, text: str) -> list:
        return text.encode().lower().split()  # bytes: only ASCII letters and white space are touched

    def whole(self, word: bytes) -> str:
        return " " + word.decode()

    def joins(self, word: bytes) -> bool:
        return True

    def size(self, whole: str) -> int:
        return len(whole) - 1 if whole.isascii() else len(self.tokenizer.normalizer.normalize_str(whole[1:]).encode())
