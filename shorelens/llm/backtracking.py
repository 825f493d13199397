"""Byte-pair encoding (BPE) using backtracking instead of a priority queue of merges.

Standard BPE splits a text into characters and repeatedly merges the adjacent pair that forms the highest-scoring token,
the leftmost on ties. A token sequence is the BPE encoding if and only if every adjacent pair is the encoding of its own
text. The tokenizer can therefore scan left to right, try the longest token compatible with the previous one, and
backtrack at a dead end. Only one valid sequence reaches any position, so a failed position is never retried.
"""

import math
from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise

import ahocorasick

_IMPOSSIBLE_SCORE = -math.inf
_PAIR_CACHE_SIZE = 1 << 17

# The steps that build a token from its characters, each as (first symbol, last symbol, score of the next merge).
MergeHistory = list[tuple[str, str, float]]


class BacktrackingTokenizer:
    """Splits text into tokens from the `scores` vocabulary. Characters not covered by a token are emitted individually.

    Scores may tie, and a token may score higher than its constituent tokens.
    """

    def __init__(self, scores: Mapping[str, float]):
        self._scores = dict(scores)
        histories = {token: self._merge(token) for token in scores if len(token) > 1}
        # Drop unreachable tokens: if a token's own characters do not merge into it, it never appears in the output.
        self._histories = {
            token: history
            for token, history in histories.items()
            if history[-1][0] == token
        }
        self._shorter = {
            token: self._longest_prefix(token) for token in self._histories
        }
        # Match on reversed text, so that the matches ending at a position are the tokens that start there.
        self._automaton = ahocorasick.Automaton()
        for token in self._histories:
            self._automaton.add_word(token[::-1], token)
        self._automaton.make_automaton()
        self._fits = lru_cache(_PAIR_CACHE_SIZE)(self.stay_apart)

    def split(self, text: str) -> list[str]:
        """Return the BPE tokens of `text` in linear time."""
        longest_match = list(text)
        last_pos = len(text) - 1
        if last_pos < 1 or not self._histories:
            return longest_match
        for end, token in self._automaton.iter(text[::-1]):
            if len(token) > len(longest_match[last_pos - end]):
                longest_match[last_pos - end] = token

        failed_bitset = bytearray(len(text) // 8 + 1)
        is_compatible = self._fits
        tokens, pos, token = [], 0, longest_match[0]
        while True:
            end = pos + len(token)
            if not failed_bitset[end >> 3] >> (end & 7) & 1 and (
                not tokens or is_compatible(tokens[-1], token)
            ):
                tokens.append(token)
                if end > last_pos:
                    return tokens
                pos, token = end, longest_match[end]
            elif len(token) > 1:
                token = self._shorter[token]
            else:
                failed_bitset[pos >> 3] |= 1 << (pos & 7)
                token = tokens.pop()
                pos -= len(token)

    def stay_apart(self, left: str, right: str) -> bool:
        """Return whether encoding the concatenation of two adjacent tokens yields the same two tokens."""
        get_score = self._scores.get
        left_steps = iter(
            self._histories.get(left) or [(left, left, _IMPOSSIBLE_SCORE)]
        )
        right_steps = iter(
            self._histories.get(right) or [(right, right, _IMPOSSIBLE_SCORE)]
        )
        (_, left_symbol, left_score), (right_symbol, _, right_score) = next(
            left_steps
        ), next(right_steps)
        while True:
            boundary_score = get_score(left_symbol + right_symbol, _IMPOSSIBLE_SCORE)
            if left_score < boundary_score >= right_score:
                return False
            if left_score < right_score:
                right_symbol, _, right_score = next(right_steps)
            elif left_score > _IMPOSSIBLE_SCORE:
                _, left_symbol, left_score = next(left_steps)
            else:
                return True

    def _merge(self, token: str) -> MergeHistory:
        symbols, history = list(token), []
        while True:
            scores = [
                self._scores.get(left + right, _IMPOSSIBLE_SCORE)
                for left, right in pairwise(symbols)
            ]
            best_score = max(scores, default=_IMPOSSIBLE_SCORE)
            history.append((symbols[0], symbols[-1], best_score))
            if best_score == _IMPOSSIBLE_SCORE:
                return history
            pos = scores.index(best_score)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]

    def _longest_prefix(self, token: str) -> str:
        prefixes = (token[:size] for size in range(len(token) - 1, 1, -1))
        return next(
            (prefix for prefix in prefixes if prefix in self._histories), token[0]
        )
