"""Probability of spellings under a unigram model of subword pieces.

A word's probability is summed over all ways to put it together from pieces,
with the forward recursion in log space. Words are handled in groups of equal
length, so that each step is one array operation.
"""

import numpy as np

WORD_START = "▁"
_STEP = np.uint64(0x9E3779B97F4A7C15)
# An unlisted character is as likely as any other of Unicode's, below this.
UNKNOWN = np.log(1e-7 / 1_114_112)


class Lattice:
    """``pieces`` with natural-log probabilities ``scores``. Words begin with
    ``WORD_START``, as do the pieces that can begin a word."""

    def __init__(self, pieces: list[str], scores: np.ndarray, block: int = 4096):
        self.block = block
        self.longest = max(map(len, pieces))
        self.powers = np.cumprod(np.array([1] + [int(_STEP)] * self.longest, np.uint64))
        self.keys = np.array([int(self._prefixes(self._codes([piece]))[0, -1]) for piece in pieces] + [0], np.uint64)
        self.scores = np.asarray(scores, float)
        # Tables from 20 bits of a key to its piece; each has the pieces that
        # lost their place in the one before.
        self.tables = []
        rest = np.arange(len(pieces))
        for shift in (44, 24, 4):
            if not len(rest):
                break
            table = np.full(1 << 20, len(pieces))
            slots = (self.keys[rest] >> np.uint64(shift) & np.uint64(0xFFFFF)).astype(np.int64)
            table[slots] = rest
            rest = rest[table[slots] != rest]
            self.tables.append((np.uint64(shift), table))
        if len(rest):
            raise ValueError(f"{len(rest)} pieces have no place of their own; use fewer pieces")

    @staticmethod
    def _codes(words: list[str]) -> np.ndarray:
        return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(words), -1)

    def _prefixes(self, codes: np.ndarray) -> np.ndarray:
        """Polynomial hashes of each word's beginnings."""
        mixed = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
        hashes = np.zeros((codes.shape[0], codes.shape[1] + 1), np.uint64)
        for t in range(codes.shape[1]):
            hashes[:, t + 1] = hashes[:, t] * _STEP + mixed[:, t]
        return hashes

    def _edges(self, hashes: np.ndarray, size: int) -> np.ndarray:
        """Piece number of each substring of ``size`` characters, by its end;
        -1 for none."""
        wanted = hashes[:, size:] - hashes[:, :-size] * self.powers[size]
        found = np.full(wanted.shape, -1)
        for shift, table in self.tables:
            at = table[(wanted >> shift & np.uint64(0xFFFFF)).astype(np.int64)]
            np.copyto(found, at, where=self.keys[at] == wanted)
        return found

    def _groups(self, words: list[str]):
        """Numbers and character codes of words of one length."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(lengths, kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
            for start in range(0, len(group), self.block):
                part = group[start : start + self.block]
                if len(part):
                    yield part, self._codes([words[n] for n in part])

    def _forward(self, codes: np.ndarray):
        n, length = codes.shape
        hashes = self._prefixes(codes)
        sizes = range(1, min(self.longest, length) + 1)
        found = {size: self._edges(hashes, size) for size in sizes}
        scores = {size: np.where(found[size] >= 0, self.scores[found[size]], UNKNOWN if size == 1 else -np.inf) for size in sizes}
        ahead = np.zeros((length + 1, n))
        for t in range(1, length + 1):
            ways = np.stack([ahead[t - size] + scores[size][:, t - size] for size in sizes if size <= t])
            top = ways.max(axis=0)
            ahead[t] = top + np.log(np.exp(ways - top).sum(axis=0))
        return ahead, found, scores

    def log_probabilities(self, words: list[str]) -> np.ndarray:
        out = np.zeros(len(words))
        for part, codes in self._groups(words):
            out[part] = self._forward(codes)[0][-1]
        return out

    def expected_counts(self, words: list[str], counts: np.ndarray) -> np.ndarray:
        """How often each piece is used for the words, over all their
        segmentations by probability."""
        total = np.zeros(len(self.scores))
        for part, codes in self._groups(words):
            ahead, found, scores = self._forward(codes)
            n, length = codes.shape
            behind = np.zeros((length + 1, n))
            for t in range(length - 1, -1, -1):
                ways = np.stack([behind[t + size] + scores[size][:, t] for size in found if t + size <= length])
                top = ways.max(axis=0)
                behind[t] = top + np.log(np.exp(ways - top).sum(axis=0))
            for size, pieces in found.items():
                share = np.exp(ahead[: length + 1 - size].T + scores[size] + behind[size:].T - ahead[-1][:, None]) * counts[part][:, None]
                known = pieces >= 0
                total += np.bincount(pieces[known], share[known], len(total))
        return total
