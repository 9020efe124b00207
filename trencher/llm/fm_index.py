"""FM-index over a list of words, searched for words with one error.

The index holds the words one after another, each closed by a delimiter, and
ranks all their suffixes.  A search keeps an interval of ranks, the words that
begin as read so far, and narrows it letter by letter.  Many searches go
on side by side, one numpy step for all of them.
"""

from __future__ import annotations

import numpy as np

DELIMITER = "\0"


def spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each i, ``counts[i]`` times: i itself, and 0, 1, 2 ..."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)


def suffix_order(codes: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``codes`` in sorted order; delimiters (code 0) differ, earlier ones come first."""
    ends = np.flatnonzero(codes == 0)
    rank = codes.astype("i8") + len(ends)
    rank[ends] = np.arange(len(ends))
    step = 1
    while True:
        follow = np.zeros_like(rank)
        follow[:-step] = rank[step:]
        keys = rank * (rank.max() + 1) + follow
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        rank[order] = np.concatenate([[0], np.cumsum(keys[1:] != keys[:-1])])
        if rank[order[-1]] == len(order) - 1:
            return order
        step *= 2


class WordIndex:
    """Index of distinct ``words``, read from their first letter on."""

    def __init__(self, words: list[str]):
        # A step puts a letter before what is matched, so words are stored backwards to be read forwards.
        text = "".join([word[::-1] + DELIMITER for word in words])
        self.alphabet, codes = np.unique(np.frombuffer(text.encode("utf-32-le"), "<u4"), return_inverse=True)
        order = suffix_order(codes)
        self.size, self.n_words = len(codes), len(words)
        self.before = codes[order - 1]
        self.places = np.sort(self.before * self.size + np.arange(self.size))
        #: Ranks at which a whole word has been read, and which word it is.
        self.whole = np.flatnonzero(self.before == 0)
        self.word_at = np.searchsorted(np.flatnonzero(codes == 0), order[self.whole])

    def narrow(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals after one more letter; an interval is empty if no word goes on so."""
        return np.searchsorted(self.places, letter * self.size + low), np.searchsorted(self.places, letter * self.size + high)

    def branches(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Every letter that follows in some word, for intervals of words read equally far: owner, letter, low, high.

        Such intervals are equal or apart, so each is looked through once, however many searches share it.
        """
        starts, first, shared = np.unique(low, return_index=True, return_inverse=True)
        owner, offset = spread(high[first] - starts)
        pairs = np.unique(owner * len(self.alphabet) + self.before[starts[owner] + offset])
        pairs = pairs[pairs % len(self.alphabet) > 0]
        owner, letter = np.divmod(pairs, len(self.alphabet))
        down, up = self.narrow(letter, starts[owner], high[first][owner])
        counts = np.bincount(owner, minlength=len(starts))
        search, offset = spread(counts[shared])
        branch = (np.cumsum(counts) - counts)[shared][search] + offset
        return search, letter[branch], down[branch], up[branch]

    def one_error(self, words: list[str], exact: np.ndarray) -> np.ndarray:
        """Pairs (position in ``words``, position in the index) of words that differ by one letter put in, left out or replaced.

        The first ``exact[i]`` letters of word i must agree; the error is behind them.
        """
        length = np.array([len(word) for word in words])
        start = np.cumsum(length) - length
        text = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        letters = np.searchsorted(self.alphabet, text)
        letters[self.alphabet[np.minimum(letters, len(self.alphabet) - 1)] != text] = -1  # in no word of the index
        # Searches without an error so far, which have all read ``depth`` letters: word, interval.
        search, low, high = np.arange(len(words)), np.zeros(len(words), "i8"), np.full(len(words), self.n_words)
        # Searches with their error behind them: word, letters read, interval.
        late = np.zeros((4, 0), "i8")
        pairs, depth = [late[:2]], 0
        while len(search) or late.shape[1]:
            done = late[1] == length[late[0]]
            word, _, down, up = late[:, done]
            first, last = np.searchsorted(self.whole, down), np.searchsorted(self.whole, up)
            pairs.append(np.stack([word[first < last], self.word_at[first[first < last]]]))
            word, read, down, up = late[:, ~done]
            late = np.stack([word, read + 1, *self.narrow(letters[start[word] + read], down, up)])

            late = np.concatenate([late, *self._errors(search, low, high, depth, exact, lambda word: letters[start[word] + depth], length)], axis=1)
            late = late[:, late[2] < late[3]]

            more = length[search] > depth
            search, low, high = search[more], low[more], high[more]
            low, high = self.narrow(letters[start[search] + depth], low, high)
            depth += 1
        return np.unique(np.concatenate(pairs, axis=1), axis=1)

    def _errors(self, search, low, high, depth, exact, next_letter, length) -> list[np.ndarray]:
        """Searches that go on after an error at ``depth``: a letter replaced, put in or left out."""
        erring = exact[search] <= depth
        search, low, high = search[erring], low[erring], high[erring]
        owner, letter, down, up = self.branches(low, high)
        word, read = search[owner], np.full(len(owner), depth)
        inside = length[word] > depth
        # Putting in the letter that follows anyway is the same as putting it in behind that one.
        new = ~inside
        new[inside] = letter[inside] != next_letter(word[inside])
        put_in = np.stack([word, read, down, up])[:, new]
        replaced = np.stack([word, read + 1, down, up])[:, new & inside]
        left_out = np.stack([search, np.full(len(search), depth + 1), low, high])[:, length[search] > depth]
        return [put_in, replaced, left_out]
