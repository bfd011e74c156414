"""Viterbi segmentation of word batches into subword pieces, reusing the computation for common prefixes.

Iterating over sorted words is a depth-first traversal of their trie. A stack holds one forward state per character of
the current word, so moving to the next word pops back to the common prefix and pushes the remaining characters.

For a unigram model, each state holds the best cumulative score. Byte-pair encoding (BPE) scores are merge ranks and
can't be summed. However, a sequence of pieces is the BPE output if and only if re-encoding each adjacent pair yields
that same pair (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). The same traversal therefore works
for BPE, with a score of zero for such pairs and negative infinity for all others.
"""

import math
from collections.abc import Callable, Iterable, Iterator

from floorwright.llm.piece_model import BYTE, NORMAL, PieceModel

# Forward state of a prefix: its best score, the id and start offset of the last piece on the best path, and its
# context (its longest suffix that is also a prefix of some piece).
_ForwardState = tuple[float, int, int, str]

# Sentinel piece id for the empty prefix and for prefixes whose last character uses byte fallback.
_NO_PIECE = -1

# In a unigram model, an out-of-vocabulary character scores this much below the lowest-scoring piece.
_FALLBACK_PENALTY = 10.0

_MAX_CACHE_ENTRIES = 1 << 19


class Segmenter:
    """Segments words that include their leading spaces. Out-of-vocabulary characters fall back to byte pieces."""

    def __init__(self, model: PieceModel):
        vocab = list(enumerate(zip(model.surfaces(), model.kinds)))
        self._pieces = {
            piece_id: surface.decode()
            for piece_id, (surface, kind) in vocab
            if kind == NORMAL
        }
        self._byte_ids = {
            surface[0]: piece_id for piece_id, (surface, kind) in vocab if kind == BYTE
        }
        self._ids = {piece: piece_id for piece_id, piece in self._pieces.items()}
        self._scores = {
            piece: model.scores[piece_id] for piece_id, piece in self._pieces.items()
        }
        self._fallback_score = min(self._scores.values()) - _FALLBACK_PENALTY
        self._beginnings = {
            piece[:end] for piece in self._ids for end in range(len(piece) + 1)
        }
        self._size = len(vocab)
        self._steps, self._neighbours = _BoundedCache(self._step), _BoundedCache(
            self._survive_merging
        )
        self._advance = (
            self._advance_by_merges if model.merges_pairs else self._advance_by_scores
        )

    def segment_sorted(self, words: Iterable[str]) -> Iterator[list[int]]:
        """Yield the piece ids of each word. Input order doesn't affect the ids, but sorting maximizes prefix reuse."""
        prev_word, path = "", [(0.0, _NO_PIECE, 0, "")]
        for word in words:
            common_prefix_len = 0
            for curr_char, prev_char in zip(word, prev_word):
                if curr_char != prev_char:
                    break
                common_prefix_len += 1
            del path[common_prefix_len + 1 :]
            for character in word[common_prefix_len:]:
                path.append(self._advance(path, character))
            reversed_ids, end = [], len(word)
            while end:
                _, piece_id, end, _ = path[end]
                if piece_id == _NO_PIECE:
                    reversed_ids += (
                        self._byte_ids[byte]
                        for byte in word[end].encode(errors="surrogateescape")[::-1]
                    )
                else:
                    reversed_ids.append(piece_id)
            yield reversed_ids[::-1]
            prev_word = word

    def _advance_by_scores(
        self, path: list[_ForwardState], character: str
    ) -> _ForwardState:
        context, matching_pieces = self._steps[path[-1][-1] + character]
        candidates = [
            (
                path[-length][0] + self._scores[self._pieces[piece_id]],
                piece_id,
                len(path) - length,
                context,
            )
            for piece_id, length in matching_pieces
        ]
        if character not in self._ids:
            candidates.append(
                (path[-1][0] + self._fallback_score, _NO_PIECE, len(path) - 1, context)
            )
        return max(candidates, key=lambda state: state[0])

    def _advance_by_merges(
        self, path: list[_ForwardState], character: str
    ) -> _ForwardState:
        context, matching_pieces = self._steps[path[-1][-1] + character]
        for piece_id, length in matching_pieces:
            if self._neighbours[path[-length][1] * self._size + piece_id]:
                return 0.0, piece_id, len(path) - length, context
        return 0.0, _NO_PIECE, len(path) - 1, context

    def _step(self, extended_context: str) -> tuple[str, tuple[tuple[int, int], ...]]:
        """Given a context plus one character, return the next context and ``(id, length)`` of each suffix piece."""
        suffixes = [
            extended_context[start:] for start in range(len(extended_context) + 1)
        ]
        context = next(suffix for suffix in suffixes if suffix in self._beginnings)
        return context, tuple(
            (self._ids[suffix], len(suffix))
            for suffix in suffixes
            if suffix in self._ids
        )

    def _survive_merging(self, pair_key: int) -> bool:
        """Check whether BPE reproduces two pieces from their characters, merging by best score, then leftmost."""
        pieces = [
            self._pieces[piece_id]
            for piece_id in divmod(pair_key, self._size)
            if piece_id != _NO_PIECE
        ]
        symbols = list("".join(pieces))
        while len(symbols) > 1:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in zip(symbols, symbols[1:])
            ]
            best_idx = scores.index(max(scores))
            if scores[best_idx] == -math.inf:
                break
            symbols[best_idx : best_idx + 2] = [
                symbols[best_idx] + symbols[best_idx + 1]
            ]
        return symbols == pieces


class _BoundedCache(dict):
    """A dict that memoizes a function and evicts all entries when it reaches the size limit."""

    def __init__(self, compute: Callable):
        super().__init__()
        self._compute = compute

    def __missing__(self, key: object) -> object:
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        self[key] = self._compute(key)
        return self[key]
