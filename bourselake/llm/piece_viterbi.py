"""Segment text into pieces with a single-pass Viterbi search driven by an Aho-Corasick automaton.

After each character, the automaton's state and its output links list every piece that ends there, and each relaxes
the best path to that position. For a unigram model, the best path maximises the sum of log-probabilities.

BPE scores are merge ranks, so summing them is meaningless. However, a piece sequence is a text's BPE encoding if and
only if every adjacent pair is the encoding of its own text (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023). A BPE step therefore scores 0 if it can follow the preceding best path, and -inf otherwise.
"""

from __future__ import annotations

import math
import sys
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bourselake.llm.arrays import sizes_to_offsets
from bourselake.llm.piece_model import (
    BPE,
    BYTE,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    PieceModel,
)

# SentencePiece scores an out-of-vocabulary character as the lowest piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0

# Maximum entry count and key length for each of a task's caches, such as those for segments and piece pairs.
_MEMO_ENTRIES, _MEMO_KEY_LENGTH = 170_000, 256

_SPACE, _LETTER, _OTHER = range(3)


class _BoundedCache(dict):
    """A cache of function results that stores only short keys and is cleared entirely when full."""

    def __init__(self, function):
        self.function = function

    def __missing__(self, key):
        if len(self) >= _MEMO_ENTRIES:
            self.clear()
        value = self.function(key)
        if len(key) <= _MEMO_KEY_LENGTH:
            self[key] = value
        return value


class Automaton:
    """An Aho-Corasick automaton. State 0 is the root, and also terminates every chain of output links."""

    def __init__(self, pieces: list[str]):
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(len(piece) + 1)},
            key=lambda p: (len(p), p),
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        vocabulary = set(pieces)
        self.pieces = [prefix if prefix in vocabulary else None for prefix in prefixes]
        self.moves: list[dict[str, int]] = [{} for _ in prefixes]
        self.failures = [0] * len(prefixes)
        self.output_links = [0] * len(prefixes)
        for state, prefix in enumerate(prefixes[1:], 1):
            parent = states[prefix[:-1]]
            character = prefix[-1]
            failure = self.step(self.failures[parent], character) if parent else 0
            self.failures[state] = failure
            self.output_links[state] = (
                failure if self.pieces[failure] else self.output_links[failure]
            )
            self.moves[parent][character] = state

    def step(self, state: int, character: str) -> int:
        """Return the next state after consuming `character`."""
        while state and character not in self.moves[state]:
            state = self.failures[state]
        return self.moves[state].get(character, 0)


def _character_classes(pieces: list[str]) -> np.ndarray:
    """Classify all code points so that the class changes within a piece only after its leading spaces.

    Any other class change is a piece boundary on every path, so text can be split there and duplicate segments
    searched once. Letters are the characters transitively connected to "e" by co-occurring in a piece.
    """
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    char_sets = [set(piece.lstrip(SPACE_MARK)) for piece in pieces]
    if not any(SPACE_MARK in chars for chars in char_sets):
        letters = {"e"}
        while frontier := [
            chars for chars in char_sets if chars & letters and not chars <= letters
        ]:
            letters.update(*frontier)
        classes[list(map(ord, letters))], classes[ord(SPACE_MARK)] = _LETTER, _SPACE
    return classes


class Segmenter:
    """Encodes normalised text as piece ids."""

    def __init__(self, model: PieceModel):
        entries = list(enumerate(zip(model.pieces, model.types)))
        self.ids = {
            piece: piece_id
            for piece_id, (piece, piece_type) in entries
            if piece_type == NORMAL
        }
        self.scores = {
            piece: model.scores[piece_id] for piece, piece_id in self.ids.items()
        }
        self.byte_ids = {
            int(piece[3:5], 16): piece_id
            for piece_id, (piece, piece_type) in entries
            if piece_type == BYTE
        }
        self.unknown_id, self.unknown_score = (
            model.types.index(UNKNOWN),
            min(self.scores.values()) - _UNKNOWN_PENALTY,
        )
        self.automaton = Automaton(list(self.ids))
        self.merges = model.model_type == BPE
        self.classes = _character_classes(list(self.ids))
        self._encoded, self._histories = _BoundedCache(
            self._encode_segment
        ), _BoundedCache(self._history)
        self._may_follow = _BoundedCache(self._stay_apart)
        # The last segment searched, with the automaton state, best score and last piece at each position.
        self._searched = ""
        self._states = [0]
        self._best = array("f", [0.0])
        self._last = [""]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated piece ids of all texts and the number of ids per text."""
        utf32_bytes = "".join(texts).encode("utf-32-le")
        classes = self.classes.take(np.frombuffer(utf32_bytes, "<i4"))
        text_offsets = sizes_to_offsets(list(map(len, texts)))
        is_boundary = np.ones(len(classes) + 1, bool)
        is_boundary[1:-1] = (classes[1:] != classes[:-1]) & (classes[:-1] != _SPACE)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(4 * boundaries), pa.py_buffer(utf32_bytes)]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        # Sorting maximises the prefix that each segment shares with the previously searched one.
        sort_indices = pc.sort_indices(segments.dictionary).to_numpy()
        encoded = pa.array(
            map(
                self._encoded.__getitem__,
                segments.dictionary.take(sort_indices).to_pylist(),
            ),
            pa.binary(),
        )
        ids = encoded.take(np.argsort(sort_indices).take(segments.indices.to_numpy()))
        id_offsets = sizes_to_offsets(pc.binary_length(ids).to_numpy() // 4)[
            np.searchsorted(boundaries, text_offsets)
        ]
        return np.frombuffer(ids.buffers()[2], np.int32, id_offsets[-1]), np.diff(
            id_offsets
        )

    def _history(self, piece: str) -> list[tuple[str, str, float]]:
        """Return a piece's BPE merge history: the first and last symbol before each merge, and the merge's score.

        The history is empty if merging the piece's characters does not produce the piece.
        """
        symbols, history = list(piece), []
        while len(symbols) > 1:
            merge_scores = [
                self.scores.get(left + right, -math.inf)
                for left, right in zip(symbols, symbols[1:])
            ]
            best_index = merge_scores.index(max(merge_scores))
            if merge_scores[best_index] == -math.inf:
                return []
            history.append((symbols[0], symbols[-1], merge_scores[best_index]))
            symbols[best_index : best_index + 2] = [
                symbols[best_index] + symbols[best_index + 1]
            ]
        return [*history, (piece, piece, -math.inf)]

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """Return whether two adjacent pieces both form without a merge across their boundary taking priority."""
        left_history = self._histories[pair[0]]
        right_history = self._histories[pair[1]]
        if not right_history or not pair[0]:
            return bool(right_history)
        left_index = right_index = 0
        while True:
            (_, tail, left_score), (head, _, right_score) = (
                left_history[left_index],
                right_history[right_index],
            )
            boundary_score = self.scores.get(tail + head, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                left_index += 1
            else:
                right_index += 1

    def _last_pieces(self, text: str) -> list[str]:
        """Return the last piece of the best path to each position; an unknown character is its own piece.

        The search resumes after the prefix shared with the previously searched text.
        """
        prefix = self._searched[: min(len(text), _MEMO_KEY_LENGTH)]
        while not text.startswith(prefix):
            prefix = prefix[:-1]
        self._searched, states, path_scores, last_pieces = (
            text,
            self._states,
            self._best,
            self._last,
        )
        del (
            states[len(prefix) + 1 :],
            path_scores[len(prefix) + 1 :],
            last_pieces[len(prefix) + 1 :],
        )
        step = self.automaton.step
        pieces = self.automaton.pieces
        output_links = self.automaton.output_links
        is_bpe = self.merges
        may_follow = self._may_follow
        scores = self.scores
        state = states[-1]
        for end, character in enumerate(text[len(prefix) :], len(prefix) + 1):
            state = step(state, character)
            output_state = state if pieces[state] else output_links[state]
            best_score, best_piece = -math.inf, character
            while output_state:
                piece = pieces[output_state]
                output_state = output_links[output_state]
                start = end - len(piece)
                if not is_bpe:
                    if path_scores[start] + scores[piece] > best_score:
                        best_score = path_scores[start] + scores[piece]
                        best_piece = piece
                elif may_follow[last_pieces[start], piece]:
                    best_score, best_piece = 0.0, piece
                    break
            if (
                not is_bpe
                and character not in scores
                and path_scores[-1] + self.unknown_score > best_score
            ):
                best_score = path_scores[-1] + self.unknown_score
                best_piece = character
            states.append(state)
            path_scores.append(best_score)
            last_pieces.append(best_piece)
        return last_pieces

    def _encode_segment(self, utf32_bytes: bytes) -> bytes:
        text = utf32_bytes.decode("utf-32-le")
        last_pieces = self._last_pieces(text)
        end = len(text)
        ids = array("i")
        while end:
            piece = last_pieces[end]
            end -= len(piece)
            if piece in self.ids:
                ids.append(self.ids[piece])
            elif self.byte_ids:
                ids.extend(self.byte_ids[byte] for byte in reversed(piece.encode()))
            elif not ids or ids[-1] != self.unknown_id:
                ids.append(self.unknown_id)
        return ids[::-1].tobytes()
