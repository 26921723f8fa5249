"""Load the vocabulary of a SentencePiece model and check which pieces can be adjacent in an encoding."""

from __future__ import annotations

import math
from functools import cache
from itertools import pairwise

from sentencepiece import SentencePieceProcessor

SPACE_MARKER = "▁"
# Field numbers and enum values from the model file's protobuf schema.
_TRAINER, _MODEL_TYPE, _SPACE_AS_SUFFIX, _USER_SYMBOLS, _UNIGRAM, _BPE = (
    2,
    3,
    24,
    31,
    1,
    2,
)
_NORMALIZER, _CHARACTER_MAP, _ADD_PREFIX, _SQUEEZE_SPACES = 3, 2, 3, 4


def _fields(message: bytes) -> dict[int, int | bytes]:
    """Parse a protobuf message, returning the last value for each field number."""
    fields, position = {}, 0

    def read_varint() -> int:
        nonlocal position
        start = position
        while message[position] & 0x80:
            position += 1
        position += 1
        return sum(
            (byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:position])
        )

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[field_number] = read_varint()
        else:
            length = {1: 8, 5: 4}.get(wire_type) or read_varint()
            fields[field_number], position = (
                message[position : position + length],
                position + length,
            )
    return fields


class Vocabulary:
    """The vocabulary of a ``.model`` file: piece ``ids`` and ``scores``, and each id's decoded bytes (``spellings``).

    Pieces are stored with real spaces. Unless the model normalises text, a literal U+2581 is therefore not treated as
    a space, as it is by the SentencePiece library, but is encoded with byte fallback and round-trips unchanged.
    """

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        model_fields = _fields(model)
        trainer_spec = _fields(model_fields.get(_TRAINER, b""))
        normalizer_spec = _fields(model_fields.get(_NORMALIZER, b""))
        model_type = trainer_spec.get(_MODEL_TYPE, _UNIGRAM)
        if (
            model_type not in (_UNIGRAM, _BPE)
            or trainer_spec.get(_SPACE_AS_SUFFIX)
            or _USER_SYMBOLS in trainer_spec
        ):
            raise ValueError(
                "Only unigram and BPE models without user symbols or trailing spaces are supported."
            )
        self.is_bpe = model_type == _BPE
        self.unknown_id = processor.unk_id()
        self.prefix = " " if normalizer_spec.get(_ADD_PREFIX, True) else ""
        should_normalize = normalizer_spec.get(_CHARACTER_MAP) or normalizer_spec.get(
            _SQUEEZE_SPACES, True
        )
        self._normalise = processor.normalize if should_normalize else None
        self._merge_history = cache(self._merges_within)
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.byte_ids: dict[int, int] = {}
        self.spellings = [b""] * len(processor)
        for piece_id in range(len(processor)):
            self._add(processor, piece_id)

    def _add(self, processor: SentencePieceProcessor, piece_id: int) -> None:
        piece = processor.id_to_piece(piece_id).replace(SPACE_MARKER, " ")
        if processor.is_byte(piece_id):
            byte = int(piece.strip("<>"), 16)
            self.byte_ids[byte], self.spellings[piece_id] = piece_id, bytes([byte])
        elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
            self.spellings[piece_id] = processor.decode([piece_id]).encode()
        else:
            self.spellings[piece_id] = piece.encode()
            if not processor.is_unused(piece_id):
                self.ids[piece], self.scores[piece] = piece_id, processor.get_score(
                    piece_id
                )

    def prepare(self, text: str) -> str:
        """Prepare text for tokenisation by applying the model's normalisation and leading space."""
        if self._normalise:
            return self._normalise(text).replace(SPACE_MARKER, " ")
        return text and self.prefix + text

    def stay_apart(self, left: str, right: str) -> bool:
        """Return whether BPE produces the two pieces side by side, with no merge across their boundary.

        Merges apply highest score first, with ties going to the leftmost. ``left`` is empty at the start of a text.
        """
        left_history = self._merge_history(left)
        right_history = self._merge_history(right)
        if not left or not right_history:
            return bool(right_history)
        left_step = right_step = 0
        while True:
            (left_score, _, left_suffix), (right_score, right_prefix, _) = (
                left_history[left_step],
                right_history[right_step],
            )
            boundary_score = self.scores.get(left_suffix + right_prefix, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                left_step += 1
            else:
                right_step += 1

    def _merges_within(self, piece: str) -> list[tuple[float, str, str]] | None:
        """Return a piece's BPE merge history: each merge's score, and the first and last symbol before that merge.

        Returns None if merging cannot produce the piece, in which case it never appears in an encoding.
        """
        symbols, history = list(piece), []
        while len(symbols) > 1:
            merge_scores = [
                self.scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            if max(merge_scores) == -math.inf:
                return None
            best_idx = merge_scores.index(max(merge_scores))
            history.append((merge_scores[best_idx], symbols[0], symbols[-1]))
            symbols[best_idx : best_idx + 2] = [
                symbols[best_idx] + symbols[best_idx + 1]
            ]
        return [*history, (-math.inf, piece, piece)]
