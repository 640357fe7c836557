"""Single-pass, left-to-right byte-pair encoding (BPE), without replaying merges on the text.

A sequence of pieces is the encoding of its text if and only if every adjacent pair is compatible,
meaning that their concatenation encodes to those same two pieces. Every prefix of an encoding is
thus also an encoding, so each text prefix has a unique last piece: the one that ends there and is
compatible with the last piece of the preceding prefix. Ids are recovered by backtracking.
"""

import math
from collections.abc import Mapping, Sequence

import ahocorasick

_NO_MERGE_SCORE = -math.inf
_MAX_CACHED_PAIRS = 500_000


class PrefixTable:
    """A BPE encoder for a vocabulary in which the highest-scoring merge is applied first.

    `pieces` maps each text to its id and score; ties are broken by the leftmost merge.
    Out-of-vocabulary characters fall back to the `byte_ids` of their UTF-8 bytes.
    """

    def __init__(
        self, pieces: Mapping[str, tuple[int, float]], byte_ids: Sequence[int]
    ):
        self._byte_ids = byte_ids
        self._scores = {text: score for text, (_, score) in pieces.items()}
        self._histories: dict[int, list[tuple[str, str, float]]] = {}
        self._compatible: dict[int, bool] = {}
        self._automaton = ahocorasick.Automaton()
        for text, (piece_id, _) in pieces.items():
            if history := self._merge_history(text):
                self._histories[piece_id] = history
                self._automaton.add_word(text, (piece_id, len(text)))
        self._automaton.make_automaton()

    def encode(self, text: str) -> list[int]:
        cache = self._compatible
        last_piece: list[tuple[int, int] | None] = [None] * (len(text) + 1)
        for index, match in self._automaton.iter(text):
            if last_piece[index + 1] is None:
                previous = last_piece[index + 1 - match[1]]
                is_compatible = previous is None or cache.get(
                    previous[0] << 32 | match[0]
                )
                if is_compatible or (
                    is_compatible is None
                    and self._test_and_remember(previous[0], match[0])
                ):
                    last_piece[index + 1] = match

        ids, end = [], len(text)
        while end:
            if match := last_piece[end]:
                ids.append(match[0])
                end -= match[1]
            else:
                end -= 1
                ids += [self._byte_ids[byte] for byte in reversed(text[end].encode())]
        return ids[::-1]

    def _merge_history(self, text: str) -> list[tuple[str, str, float]] | None:
        """Return (first symbol, last symbol, next merge score) for each step in building a piece.

        Returns None if the piece is unreachable by merging, and so never occurs in an encoding.
        """
        symbols, history = list(text), []
        while len(symbols) > 1:
            scores = [
                self._scores.get(a + b, _NO_MERGE_SCORE)
                for a, b in zip(symbols, symbols[1:])
            ]
            best_score = max(scores)
            if best_score == _NO_MERGE_SCORE:
                return None
            history.append((symbols[0], symbols[-1], best_score))
            pos = scores.index(best_score)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        return [*history, (text, text, _NO_MERGE_SCORE)]

    def _test_and_remember(self, left: int, right: int) -> bool:
        if len(self._compatible) >= _MAX_CACHED_PAIRS:
            self._compatible.clear()
        is_compatible = self._compatible[left << 32 | right] = self._are_compatible(
            left, right
        )
        return is_compatible

    def _are_compatible(self, left: int, right: int) -> bool:
        """Return whether two adjacent pieces can form without a merge across their boundary."""
        left_history = iter(self._histories[left])
        right_history = iter(self._histories[right])
        _, tail, left_score = next(left_history)
        head, _, right_score = next(right_history)
        while True:
            boundary_score = self._scores.get(tail + head, _NO_MERGE_SCORE)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == _NO_MERGE_SCORE:
                return True
            if left_score >= right_score:
                _, tail, left_score = next(left_history)
            else:
                head, _, right_score = next(right_history)
