"""Word-wise use of a BPE tokenizer whose vocabulary marks word ends.

Such a tokenizer drops white space, so a text's ids are the ids of its
space-separated words in order.  Every new word is encoded once and remembered;
that is about ten times faster than encoding whole texts.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np

SLICE_CHARS = 1_000_000  # a longer text is worked on in slices, cut at a space
LINE_WORDS = 250  # plain words that are encoded together


def slices(text: str, size: int = SLICE_CHARS) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters; every cut replaces one blank."""
    start = 0
    while len(text) - start > size:
        cut = text.find(" ", start + size)
        if cut < 0:
            break
        yield text[start:cut]
        start = cut + 1
    yield text[start:]


def split_words(text: str) -> list[str]:
    """Words between blanks and line breaks; other white space stays inside a word."""
    return text.replace("\n", " ").split(" ")


class WordEncoder:
    """Encodes words with a tokenizers file; remembers up to ``remember`` words."""

    def __init__(self, path: str, remember: int):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        suffix = json.loads(self.tokenizer.to_str())["model"].get("end_of_word_suffix")
        if not suffix:
            raise ValueError(f"{path}: word-wise encoding needs a vocabulary that marks word ends")
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self._ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends[[i for piece, i in vocabulary.items() if piece.endswith(suffix)]] = True
        self._remember = remember
        self.known: dict[str, bytes]
        self.forget()

    def forget(self) -> None:
        """Free the memory of all words."""
        self.known = {"": b""}

    def learn(self, words: Iterable[str]) -> None:
        """Make sure that ``known`` holds the ids of ``words`` as little-endian 32-bit bytes."""
        words = words if isinstance(words, set) else set(words)
        if len(self.known) + len(words) > self._remember:
            self.forget()
        new = words.difference(self.known)
        # The vocabulary ignores case.  Other scripts keep theirs here, as lower-casing can change their letters' number.
        plain = lambda w: w.lower() if w.isascii() else w
        letters, cores, ends, other = [], {}, {}, set()
        for word in new:
            if word.isalpha():
                if word.islower() or not word.isascii():
                    letters.append(word)
                else:
                    cores[word] = word.lower()
            elif word[-1] in ".," and word[:-1].isalpha():
                ends[word] = plain(word[:-1])
            else:
                other.add(word)
        other.update({w[-1] for w in ends}.difference(self.known))
        letters += {*cores.values(), *ends.values()}.difference(self.known, new)
        rest = list(other | self._learn_plain(letters))
        for word, code in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            self.known[word] = np.array(code.ids, "<u4").tobytes()
        for word, core in cores.items():
            self.known[word] = self.known[core]
        for word, core in ends.items():
            self.known[word] = self.known[core] + self.known[word[-1]]

    def _learn_plain(self, words: list[str]) -> set[str]:
        """Encode words of letters only, many to a line; returns those that need a call of their own."""
        lines = [words[i : i + LINE_WORDS] for i in range(0, len(words), LINE_WORDS)]
        left: set[str] = set()
        codes = self.tokenizer.encode_batch_fast([" ".join(x) for x in lines], add_special_tokens=False)
        for line, code in zip(lines, codes):
            ids = np.array(code.ids, "<u4")
            ends = np.flatnonzero(self._ends[ids]) + 1
            if len(ends) != len(line) or ends[-1] != len(ids):
                left.update(line)
                continue
            data, start = ids.tobytes(), 0
            for word, end in zip(line, ends.tolist()):
                self.known[word] = data[4 * start : 4 * end]
                start = end
        return left

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit numbers."""
        out = []
        for part in slices(text):
            words = split_words(part)
            self.learn(words)
            out.append(b"".join(map(self.known.__getitem__, words)))
        return b"".join(out)

    def encode_many(self, texts: list[str]) -> Iterator[bytes]:
        """``encode`` for each text; short texts share one look at their new words."""
        group: list[list[str]] = []
        size = 0
        for text in texts:
            if len(text) > SLICE_CHARS:
                yield from self._flush(group)
                group, size = [], 0
                yield self.encode(text)
                continue
            group.append(split_words(text))
            size += len(text)
            if size > SLICE_CHARS:
                yield from self._flush(group)
                group, size = [], 0
        yield from self._flush(group)

    def _flush(self, group: list[list[str]]) -> Iterator[bytes]:
        if group:
            self.learn(set().union(*group))
            for words in group:
                yield b"".join(map(self.known.__getitem__, words))


@cache
def word_encoder(path: str) -> WordEncoder:
    """The process's encoder for a tokenizer; a Python worker keeps its words from task to task."""
    return WordEncoder(path, remember=800_000)
