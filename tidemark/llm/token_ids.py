"""Token ids of whole texts by a vocabulary file of the tokenizers library.

Running text goes through the library at under a megabyte a second.  When the
vocabulary cuts texts into words by one pattern before its merges, the same cut
is made here and the library encodes each distinct word once per Python worker.
Other vocabularies get every text whole.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Iterator
from itertools import chain, islice
from pathlib import Path

import numpy as np
import regex

CACHED_WORDS = 1_000_000  # about 180 MB per Python worker
CACHED_STRETCHES = 400_000  # about 70 MB
_TEXT_AT_ONCE = 1 << 20


class TextEncoder:
    """Encodes texts to arrays of ids; goes to tasks as the text of its vocabulary file."""

    def __init__(self, path: str):
        self.vocabulary = Path(path).read_text(encoding="utf-8")
        self._start()

    def _start(self) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(self.vocabulary)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.size = self.tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")
        self.code = "H" if self.dtype.itemsize == 2 else "I"
        self.pattern = _word_pattern(json.loads(self.vocabulary))
        self.stretches: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}
        if self.pattern:
            self.word_tokenizer = Tokenizer.from_str(self.vocabulary)
            self.word_tokenizer.encode_special_tokens = True
            self.word_tokenizer.normalizer = None
            self.word_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
                add_prefix_space=False, use_regex=False
            )

    def __getstate__(self) -> dict:
        return {"vocabulary": self.vocabulary}

    def __setstate__(self, state: dict) -> None:
        self.vocabulary = state["vocabulary"]
        known = _workers.get(self.vocabulary)
        if known is None:
            self._start()
            _workers[self.vocabulary] = self
        else:
            self.__dict__ = known.__dict__

    def encode(self, texts: list[str | None], end_id: int) -> Iterator[np.ndarray]:
        """Ids of each text followed by ``end_id``; a null text is empty."""
        end = array(self.code, [end_id]).tobytes()
        group: list[str] = []
        size = 0
        for text in texts:
            group.append(text or "")
            size += len(group[-1])
            if size >= _TEXT_AT_ONCE:
                yield from self._encode_group(group, end)
                group, size = [], 0
        yield from self._encode_group(group, end)

    def _encode_group(self, group: list[str], end: bytes) -> Iterator[np.ndarray]:
        if not self.pattern:
            for e in self.tokenizer.encode_batch_fast(group, add_special_tokens=False):
                yield np.frombuffer(array(self.code, e.ids).tobytes() + end, self.dtype)
            return
        # Words lie between blanks, so stretches between blanks have ids of their own too.
        cut = [text.replace("\n", " ").split(" ") for text in group]
        _make_room(self.stretches, CACHED_STRETCHES)
        new = set().union(*cut).difference(self.stretches)
        self._encode_stretches(list(new))
        for stretches in cut:
            ids = b"".join(map(self.stretches.__getitem__, stretches))
            yield np.frombuffer(ids + end, self.dtype)

    def _encode_stretches(self, new: list[str]) -> None:
        _make_room(self.words, CACHED_WORDS)
        together = " ".join(new)
        recent = {c for c in set(together) if unicodedata.category(c) == "Cn"}
        if recent:  # characters that only the library may know how to cut
            whole = [stretch for stretch in new if not recent.isdisjoint(stretch)]
            for stretch, e in zip(whole, self.tokenizer.encode_batch_fast(whole, add_special_tokens=False), strict=True):
                self.stretches[stretch] = array(self.code, e.ids).tobytes()
            new = [stretch for stretch in new if recent.isdisjoint(stretch)]
            together = " ".join(new)
        cut = [[s] if s in self.words else self.pattern.findall(s) for s in _folded(together).split(" ")]
        missing = list(set(chain.from_iterable(cut)).difference(self.words))
        encoded = self.word_tokenizer.encode_batch_fast(missing, add_special_tokens=False)
        for word, e in zip(missing, encoded, strict=True):
            self.words[word] = array(self.code, e.ids).tobytes()
        for stretch, words in zip(new, cut, strict=bool(new)):
            self.stretches[stretch] = (
                self.words[words[0]] if len(words) == 1 else b"".join([self.words[word] for word in words])
            )


def _make_room(cache: dict[str, bytes], limit: int) -> None:
    """Halve a full cache; what was met first stays, as frequent words come early."""
    if len(cache) > limit:
        for key in list(islice(cache, limit // 2, None)):
            del cache[key]


_workers: dict[str, TextEncoder] = {}


def _folded(text: str) -> str:
    """Composed and lower-cased letter by letter, without the final form of sigma."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def _word_pattern(vocabulary: dict) -> regex.Pattern | None:
    """The pattern of the words that a lower-casing vocabulary keeps, or None if it works otherwise."""
    folds = [x["type"] for x in (vocabulary.get("normalizer") or {}).get("normalizers", [])]
    cuts = (vocabulary.get("pre_tokenizer") or {}).get("pretokenizers", [])
    if (
        folds == ["NFC", "Replace", "Lowercase"]
        and [x["type"] for x in cuts] == ["Split", "ByteLevel"]
        and (cuts[0]["behavior"], cuts[0]["invert"], cuts[1]["use_regex"]) == ("Removed", True, False)
    ):
        return regex.compile(cuts[0]["pattern"]["Regex"])
    return None
