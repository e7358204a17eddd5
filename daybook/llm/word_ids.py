"""Encode whole texts word by word, remembering the ids of words seen before.

Many tokenizers never put a word and the space of the next one into one token.
A word behind a space then has the same ids wherever it stands, and a corpus
repeats most of its words.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

REMEMBERED = 250_000
WORDS_AT_ONCE = 256


class WordIds:
    """The ids of words that follow a space, as little-endian bytes.

    ``encode`` gives the ids of some texts; ``token_bytes`` the number of UTF-8
    bytes that each id stands for, which tells where words end when many are
    encoded as one text.

    When ``ids`` holds ``remembered`` words, it becomes ``older``; words met again
    move back, the others go with the next change.
    """

    def __init__(self, encode: Callable[[list[str]], list[np.ndarray]], token_bytes: np.ndarray,
                 dtype: np.dtype, space: str = " ", remembered: int = REMEMBERED):
        self.remembered = remembered
        self.encode, self.token_bytes, self.dtype, self.space = encode, token_bytes, dtype, space
        self.ids: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _bytes(self, ids: np.ndarray) -> bytes:
        return ids.astype(self.dtype).tobytes()

    def _learn(self, words: list[str]) -> None:
        # Space at a word's end would join the next word's.
        alone = [w for w in words if " " in w or not w or w[-1].isspace()]
        together = sorted(set(words).difference(alone)) if alone else words
        groups = [together[i:i + WORDS_AT_ONCE] for i in range(0, len(together), WORDS_AT_ONCE)]
        texts = [" " + " ".join(g) for g in groups]
        width, wider = self.dtype.itemsize, len(self.space.encode()) - 1
        for group, text, ids in zip(groups, texts, self.encode([t.replace(" ", self.space) for t in texts])):
            starts = np.flatnonzero(np.frombuffer(text.encode(), np.uint8) == 32)
            due = np.append(starts[1:], len(text.encode())) + wider * np.arange(1, len(group) + 1)
            ends = np.cumsum(self.token_bytes[ids])
            cuts = np.searchsorted(ends, due)
            if len(ids) and cuts[-1] == len(ids) - 1 and np.array_equal(ends[cuts], due):
                data, cuts = self._bytes(ids), ((cuts + 1) * width).tolist()
                self.ids.update(zip(group, [data[i:j] for i, j in zip([0, *cuts], cuts)]))
            else:  # some id stands for text of unknown length
                alone += group
        for word, ids in zip(alone, self.encode([self.space + w for w in alone])):
            self.ids[word] = self._bytes(ids)

    def of(self, split: list[list[str]]) -> list[bytes]:
        """The ids of each list of words."""
        needed = set().union(*split)
        new = needed.difference(self.ids)
        if len(self.ids) + len(new) > self.remembered:
            self.ids, self.older, new = {}, self.ids, needed
        met = {word: self.older[word] for word in new if word in self.older}
        self.ids.update(met)
        if len(met) < len(new):
            self._learn(list(new.difference(met)))
        return [b"".join(map(self.ids.__getitem__, words)) for words in split]
