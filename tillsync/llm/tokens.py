"""Token ids of whole texts, encoded word by word with a bounded cache.

Byte-pair tokenizers never join a token across a single space between two visible characters, so
a text can be cut there and every distinct word encoded once. Texts in which white space comes in
runs are cut only where that rule holds. The ids equal those of the whole text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from itertools import chain

import numpy as np

#: Never joined with the letters before them, so "word," has the ids of "word" and of ",".
MARKS = ".,;:!?|*%$#&+-\"()"
#: Marks a piece that follows nothing; no valid text has this character.
WHOLE = "\ud800"
#: Before a single space between visible characters.
CUT = re.compile(r"(?<=\S)(?= \S)")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizer, read once where the job starts; it has a few MB."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class _Words(dict):
    """Codes of words that follow a space; a word seen for the first time gets the next one.

    One that white space touches has no ids of its own: -1.
    """

    def __init__(self, next_code: Callable[[str], int]):
        super().__init__()
        self.next_code = next_code

    def __missing__(self, word: str) -> int:
        spaced = not word or word[0].isspace() or word[-1].isspace()
        code = self[word] = -1 if spaced else self.next_code(word)
        return code


class WordEncoder:
    """Encodes batches of texts; at most ``max_words`` distinct words are remembered.

    A code is the place of a word's ids in ``ids``, by ``starts`` and ``sizes``. Words get their
    codes while a batch is looked up, and all new ones their ids at once afterwards.
    """

    def __init__(self, tokenizer_json: str, max_words: int = 900_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.max_words = max_words
        self._forget()

    def _forget(self) -> None:
        self.words = _Words(self._new)
        self.marks: dict[str, int] = {}
        self.new: list[str] = []
        self.ids, self.starts, self.sizes = (np.empty(0, t) for t in (np.uint32, np.int64, np.int64))

    def _new(self, piece: str) -> int:
        self.new.append(piece)
        return len(self.starts) + len(self.new) - 1

    def _whole(self, piece: str) -> int:
        """The code of a piece that follows nothing; it is not remembered."""
        return self._new(WHOLE + piece)

    def _encoded(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces and their number for each."""
        found = [e.ids for e in self.tokenizer.encode_batch(pieces, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, sizes.sum()), sizes

    def _letters(self, words: list[str], at_once: int = 100) -> tuple[np.ndarray, np.ndarray]:
        """As ``_encoded`` for words of letters only, many in one text, which takes half the time."""
        groups = [words[i:i + at_once] for i in range(0, len(words), at_once)]
        ids, sizes = [np.empty(0, np.uint32)], [np.empty(0, np.int64)]
        for group, found in zip(groups, self.tokenizer.encode_batch(
                [" " + " ".join(g) for g in groups], add_special_tokens=False), strict=True):
            many = np.bincount(np.array(found.word_ids, np.int64), minlength=len(group))
            one = np.array(found.ids, np.uint32)
            if len(many) != len(group) or not many.all():  # a word that is cut further
                one, many = self._encoded([" " + w for w in group])
            ids.append(one)
            sizes.append(many)
        return np.concatenate(ids), np.concatenate(sizes)

    def _learn(self) -> None:
        """Give every new code its ids."""
        first, letters, others, marked = len(self.starts), [], [], []
        for at, word in enumerate(self.new):  # grows by words without their mark
            if word.isalpha():
                letters.append(at)
            elif word[0] == WHOLE:
                others.append(at)
            elif (bare := word.rstrip(MARKS)) != word and bare[-1:].isalpha():
                mark = word[len(bare):]
                if mark not in self.marks:
                    self.marks[mark] = self._whole(mark)
                marked.append((at, self.words[bare], self.marks[mark]))
            else:
                others.append(at)
        new, self.new = self.new, []
        starts, sizes = np.zeros(len(new), np.int64), np.zeros(len(new), np.int64)
        end, parts = len(self.ids), [self.ids]
        for places, (ids, counts) in (
                (letters, self._letters([new[i] for i in letters])),
                (others, self._encoded([new[i][1:] if new[i][0] == WHOLE else " " + new[i]
                                        for i in others]))):
            starts[places], sizes[places] = np.cumsum(counts) - counts + end, counts
            parts.append(ids)
            end += len(ids)
        self.ids = np.concatenate(parts)
        self.starts = np.concatenate([self.starts, starts])
        self.sizes = np.concatenate([self.sizes, sizes])
        if marked:  # the ids of a word, then those of its mark
            at, pair = np.array([m[0] for m in marked]) + first, np.array([m[1:] for m in marked])
            self.sizes[at] = self.sizes[pair].sum(axis=1)
            self.starts[at] = np.cumsum(self.sizes[at]) - self.sizes[at] + len(self.ids)
            self.ids = np.concatenate([self.ids, self._gather(pair.ravel())])

    def _gather(self, codes: np.ndarray) -> np.ndarray:
        sizes = self.sizes[codes]
        before = np.cumsum(sizes) - sizes
        return self.ids[np.repeat(self.starts[codes] - before, sizes) + np.arange(sizes.sum())]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, as unsigned 32-bit integers."""
        if len(self.starts) > self.max_words:
            self._forget()
        parts = []
        for text in texts:
            first, *words = text.split(" ")
            codes = np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))
            if (len(codes) and codes.min() < 0) or first != first.strip() or (words and not first):
                # White space comes in runs here.
                first, *pieces = CUT.split(text)
                last = [self._whole(pieces.pop())] if pieces else []
                codes = np.array([self.words[p[1:]] for p in pieces] + last, np.int64)
            parts += [[self._whole(first)], codes]
        self._learn()
        if not texts:
            return []
        ends = np.cumsum([len(a) + len(b) for a, b in zip(parts[::2], parts[1::2], strict=True)])
        codes = np.concatenate(parts).astype(np.int64)
        tokens = np.cumsum(self.sizes[codes])
        return np.split(self._gather(codes), tokens[ends[:-1] - 1])


_encoders: dict[int, WordEncoder] = {}


def encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of this worker process, kept from task to task."""
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(tokenizer_json)
    return _encoders[key]
