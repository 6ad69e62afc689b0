"""Represent a SentencePiece model as a lattice whose best path through a text is the model's segmentation.

In a unigram model, an edge's weight is its piece's score. A BPE model applies merges instead, but its output is the
only segmentation in which every adjacent pair, encoded in isolation, yields the same two pieces (Berglund and van der
Merwe, "Formalizing BPE Tokenization", 2023). BPE edges therefore have weight 0 for such pairs and -inf otherwise.

The state at a text boundary is the piece covering the preceding character, stored as its start and end offsets
relative to the boundary.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
from sentencepiece import SentencePieceProcessor

State = tuple[int, int]
Matrix = dict[tuple[State, State], float]

# Sentinel state for the start and end of a text.
NO_PIECE: State = (0, 0)

# Field numbers and enum values from sentencepiece_model.proto.
_PIECES, _TRAINER_SPEC, _TYPE, _BYTE_FALLBACK = 1, 2, 3, 35
_UNIGRAM, _BPE = 1, 2
_NORMAL, _USER_DEFINED, _UNUSED = 1, 4, 5
# A normalizer_spec with no character map, dummy prefix or whitespace removal. Appending it overrides the model's spec.
_IDENTITY_NORMALIZER_SPEC = b"\x1a\x06\x12\x00\x18\x00\x20\x00"
_UNKNOWN_PENALTY = 10.0


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialized protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        position += 1
        byte = message[position - 1]
        return byte if byte < 128 else byte - 128 + (read_varint() << 7)

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            position += size
            yield field_number, message[position - size : position]


class PieceModel:
    """Vocabulary and scores of a unigram or BPE model. User-defined and unused pieces are not supported."""

    def __init__(self, proto: bytes) -> None:
        fields = list(_fields(proto))
        trainer_spec = dict(
            _fields(
                b"".join(
                    value
                    for field_number, value in fields
                    if field_number == _TRAINER_SPEC
                )
            )
        )
        piece_types = [
            dict(_fields(value)).get(_TYPE, _NORMAL)
            for field_number, value in fields
            if field_number == _PIECES
        ]
        if trainer_spec.get(_TYPE, _UNIGRAM) not in (_UNIGRAM, _BPE) or {
            _USER_DEFINED,
            _UNUSED,
        } & set(piece_types):
            raise ValueError(
                "only unigram and BPE models without user-defined or unused pieces form a lattice"
            )
        processor = SentencePieceProcessor(model_proto=proto)
        normal_ids = [
            piece_id
            for piece_id, piece_type in enumerate(piece_types)
            if piece_type == _NORMAL
        ]
        self.proto = proto
        self.merges = trainer_spec.get(_TYPE) == _BPE
        self.scores = {
            processor.id_to_piece(piece_id): processor.get_score(piece_id)
            for piece_id in normal_ids
        }
        self.longest = max(map(len, self.scores))
        self.unknown_score = min(self.scores.values()) - _UNKNOWN_PENALTY
        self.unknown_id = (
            None if trainer_spec.get(_BYTE_FALLBACK) else processor.unk_id()
        )


class Lattice:
    """A model's segmentation lattice over chunks of normalized text."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._step = lru_cache(maxsize=2**16)(self._weight)

    @cached_property
    def _verbatim(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(
            model_proto=self._model.proto + _IDENTITY_NORMALIZER_SPEC
        )

    def _weight(self, prev_piece: str, piece: str) -> float:
        if not self._model.merges:
            return self._model.scores.get(piece, self._model.unknown_score)
        known_pieces = [
            part for part in (prev_piece, piece) if part in self._model.scores
        ]
        return (
            0.0
            if self._verbatim.encode("".join(known_pieces), out_type=str)
            == known_pieces
            else -math.inf
        )

    def _ends(self, text: str, start: int) -> list[int]:
        """Return the end offsets of all pieces that begin at ``start``. Any single character counts as a piece."""
        candidate_ends = range(
            start + 2, min(start + self._model.longest, len(text)) + 1
        )
        return [
            start + 1,
            *(end for end in candidate_ends if text[start:end] in self._model.scores),
        ]

    def _covering(self, text: str, boundary: int) -> list[State]:
        starts = range(max(boundary - self._model.longest, 0), boundary)
        return [
            (start, end)
            for start in starts
            for end in self._ends(text, start)
            if end >= boundary
        ]

    def _first_cut(self, text: str, boundaries: range) -> int | None:
        """Return the first cut point (a boundary that no piece crosses), or None if there is none."""
        return next(
            (
                offset
                for offset in boundaries
                if all(end == offset for _, end in self._covering(text, offset))
            ),
            None,
        )

    def _advance(self, text: str, paths: Matrix, boundary: int) -> Matrix:
        """Extend the best paths from each entry state to each state at the boundary (the Viterbi recursion)."""
        paths_by_end: dict[int, Matrix] = defaultdict(dict)
        for (entry_state, last_state), score in paths.items():
            paths_by_end[last_state[1]][entry_state, last_state] = score
        for start in range(min(paths_by_end, default=boundary), boundary):
            for (entry_state, last_state), score in paths_by_end.pop(start, {}).items():
                for end in self._ends(text, start):
                    new_score = score + self._step(
                        text[last_state[0] : start], text[start:end]
                    )
                    if new_score > paths_by_end[end].get(
                        (entry_state, (start, end)), -math.inf
                    ):
                        paths_by_end[end][entry_state, (start, end)] = new_score
        return {
            states: score
            for group in paths_by_end.values()
            for states, score in group.items()
        }

    def transfer(self, text: str, start: int, end: int) -> Matrix:
        """Return the best score from each state at ``start`` to each state at ``end``, up to an additive constant.

        Unreachable pairs are omitted. ``text`` must extend past both offsets by the maximum piece length, or to the
        document boundary. All best paths coincide between the first and last cut points, so that span contributes
        only a constant and is skipped.
        """
        paths = {
            (state, state): 0.0 for state in self._covering(text, start) or [NO_PIECE]
        }
        if (first_cut := self._first_cut(text, range(start, end))) is not None:
            last_cut = self._first_cut(text, range(end - 1, start - 1, -1))
            paths = _collapse_exit_states(
                self._advance(text, paths, first_cut), last_cut
            )
        paths = self._advance(text, paths, end)
        return {
            (
                (entry_state[0] - start, entry_state[1] - start),
                (exit_state[0] - end, exit_state[1] - end),
            ): score
            for (entry_state, exit_state), score in (
                _collapse_exit_states(paths, end) if end == len(text) else paths
            ).items()
        }

    def backtrace(
        self, text: str, start: int, end: int, entry_state: State, exit_state: State
    ) -> np.ndarray:
        """Return the piece IDs on the best path between two states.

        Any subpath of a best path is optimal for its own substring, so SentencePiece can recover it in native code.
        """
        return np.array(
            self._verbatim.encode(text[start + entry_state[1] : end + exit_state[1]]),
            np.int32,
        )


def _collapse_exit_states(paths: Matrix, boundary: int) -> Matrix:
    """Keep only the best path from each entry state, at a boundary where the last piece no longer matters."""
    return {
        (entry_state, (boundary, boundary)): score
        for (entry_state, _), score in sorted(paths.items(), key=lambda path: path[1])
    }


def product(left: Matrix, right: Matrix) -> Matrix:
    """Combine the transfer matrices of two adjacent spans using the max-plus product, which is associative."""
    transitions = defaultdict(list)
    for (mid_state, exit_state), score in right.items():
        transitions[mid_state].append((exit_state, score))
    result: Matrix = {}
    for (entry_state, mid_state), left_score in left.items():
        for exit_state, right_score in transitions[mid_state]:
            result[entry_state, exit_state] = max(
                left_score + right_score,
                result.get((entry_state, exit_state), -math.inf),
            )
    return result


def find_boundary_states(
    matrices: list[Matrix], entry_state: State, exit_state: State
) -> list[State]:
    """Return the boundary states on the best path through consecutive spans, from ``entry_state`` to ``exit_state``."""
    prefixes = [{(entry_state, entry_state): 0.0}]
    for matrix in matrices[:-1]:
        prefixes.append(product(prefixes[-1], matrix))
    states = [exit_state]
    for prefix, matrix in zip(reversed(prefixes), reversed(matrices)):
        candidates = (
            (score + matrix.get((state, states[-1]), -math.inf), state)
            for (_, state), score in prefix.items()
        )
        states.append(max(candidates)[1])
    return states[::-1]
