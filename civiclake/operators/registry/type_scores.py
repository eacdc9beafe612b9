"""Naive Bayes scores for one batch of names, inside the task that holds them.

A batch is two arrays of equal length: the number of a name, ascending, and of one of its words.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# At most about so many pairs of a name's word and a type are in memory at a time.
MAX_CELLS = 1 << 20


def _fields(uses: pa.ListArray) -> list[np.ndarray]:
    return [field.to_numpy() for field in uses.flatten().flatten()]


class WordCounts:
    """Each word's `uses`: a type's position, ascending, its rows, and the word's count in it."""

    def __init__(self, uses: pa.ListArray, train_rows: int, largest_type_rows: int):
        self.uses = uses
        self.train_rows = train_rows
        self.largest = float(largest_type_rows)
        positions, type_rows, self.counts = _fields(uses)
        self.widths = uses.value_lengths().to_numpy()
        self.keys = np.repeat(np.arange(len(uses)), self.widths) << 32 | positions
        starts = np.cumsum(self.widths) - self.widths
        self.word_rows = np.add.reduceat(self.counts, starts)
        self.best_shares = np.maximum.reduceat((self.counts + 1) / type_rows, starts)

    def likeliest(
        self, names: np.ndarray, words: np.ndarray, max_types: int
    ) -> np.ndarray:
        """The position of each name's best type among those that share a word with it, else 0.

        A word like "DI" would pair every name with every type. So candidates come from words of at
        most `max_types` types, and wider ones are consulted only while another type could win.
        """
        answers = np.zeros(names.max(initial=0) + 1, np.int64)
        while len(names):
            asked = np.isin(names, names[self.widths[words] <= max_types])
            for settled, positions in self._settled(
                names[asked], words[asked], max_types
            ):
                answers[settled] = positions
            waiting = answers[names] == 0
            names = names[waiting]
            words = words[waiting]
            max_types = 8 * max_types
        return answers

    def scores(
        self, words: np.ndarray, starts: np.ndarray, types: np.ndarray
    ) -> np.ndarray:
        """A score per name and type. `types` has a row of positions and one of their rows.

        A count is smoothed by the one that chance would give, but below one. A fixed count would
        swamp a small type and let a large one claim that type's own words.
        """
        (positions, type_rows), (distinct, which) = types, np.unique(
            words, return_inverse=True
        )
        wanted = distinct[:, None] << 32 | positions
        places = np.minimum(self.keys.searchsorted(wanted), len(self.keys) - 1)
        counts = np.where(self.keys[places] == wanted, self.counts[places], 0)
        expected = self.word_rows[distinct, None] * (type_rows / self.train_rows)
        logs = np.log((counts + expected / (1 + expected)) / type_rows)
        totals = np.log(type_rows) + np.add.reduceat(logs[which], starts)
        shares_a_word = np.logical_or.reduceat((counts > 0)[which], starts)
        return np.where(shares_a_word, totals.round(9), -np.inf)

    def _ceilings(
        self, words: np.ndarray, starts: np.ndarray, narrow: np.ndarray
    ) -> np.ndarray:
        """For each name, a bound on the score of any type that is no candidate.

        Such a type lacks all narrow words. Each costs it at least that word's overall rarity, and
        the commonest of them also caps the weight that it can have from its size.
        """
        rarities = self.word_rows[words] / self.train_rows
        weights = self.largest / (
            1 + np.maximum.reduceat(rarities * narrow, starts) * self.largest
        )
        factors = np.where(narrow, rarities, self.best_shares[words])
        bounds = np.log(weights) + np.add.reduceat(np.log(factors), starts)
        return np.where(np.logical_and.reduceat(narrow, starts), -np.inf, bounds)

    def _settled(
        self, names: np.ndarray, words: np.ndarray, max_types: int
    ) -> Iterator[tuple]:
        """The names whose best candidate no other type can beat, and its position."""
        distinct, starts = np.unique(names, return_index=True)
        narrow = self.widths[words] <= max_types
        types = np.stack(_fields(self.uses.take(np.unique(words[narrow])))[:2])
        # The last position comes first, and so wins a tie.
        types = types[:, np.unique(types[0], return_index=True)[1][::-1]]
        blocks = math.ceil(len(words) * types.shape[1] / MAX_CELLS)
        if blocks > 1 and len(distinct) > 1:
            middle = starts[len(starts) // 2]
            for half in (slice(middle), slice(middle, None)):
                yield from self._settled(names[half], words[half], max_types)
        elif blocks:
            parts = np.array_split(types, blocks, axis=1)
            scores = np.hstack([self.scores(words, starts, part) for part in parts])
            settled = scores.max(axis=1) > self._ceilings(words, starts, narrow) + 1e-8
            yield distinct[settled], types[0, scores.argmax(axis=1)[settled]]
