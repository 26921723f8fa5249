"""SentencePiece tokenization using a streaming Viterbi search.

For a unigram model, a path's score is the sum of its pieces' log-probabilities. BPE scores are merge ranks and cannot
be summed. The BPE encoding is instead the unique path in which every adjacent pair of pieces is reproduced by running
BPE on their concatenation, so transitions are simply valid or invalid. Both model types get their canonical token ids.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Callable, Collection, Iterable, Iterator
from io import StringIO
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike

from tarnhouse.llm.piece_vocabulary import Vocabulary

# Maximum number of entries per cache group, and maximum length of a cached key.
_REMEMBERED, _LONGEST_REMEMBERED = 2**19, 32
# Length of the word prefix for which the committed ids and search state are cached.
_HEAD = 6
# Approximate size of a cached search state, relative to a regular cache entry.
_HEAD_ROOM = 5
# Maximum size in bytes of the cached words and their ids.
_WORD_BYTES = 20 * 2**20
# Texts are buffered up to this many bytes, then split into words as one batch.
_BYTES_AT_ONCE = 2**20
# Score penalty for an out-of-vocabulary character, relative to the rarest piece.
_UNKNOWN_PENALTY = 10


class _BoundedCache(dict):
    """Computes values on a cache miss. Caches with the same ``registry`` share a limit and are cleared together."""

    __slots__ = ("_work_out", "_filled", "_room")

    def __init__(self, loader: Callable, registry: list[dict], entry_weight: int = 1):
        self._work_out = loader
        self._filled = registry
        self._room = entry_weight

    def __missing__(self, key: str):
        if len(key) > _LONGEST_REMEMBERED:
            return self._work_out(self, key)
        if len(self._filled) * self._room >= _REMEMBERED:
            while self._filled:
                self._filled.pop().clear()
        self._filled.append(self)
        self[key] = value = self._work_out(self, key)
        return value


class _WordIdCache:
    """Caches words and their packed ids in Arrow arrays, which are cleared when they exceed the size limit.

    Python objects would use several times as much memory. Each word hashes to a slot that holds its index in the
    arrays. A word evicted by a hash collision is encoded again.
    """

    def __init__(self, loader: Callable[[str], bytes]):
        self._work_out = loader
        self._forget()

    def __iter__(self) -> Iterator[str]:
        return iter(self._words[1:].to_pylist())

    def of(self, words: pa.LargeStringArray) -> pa.LargeBinaryArray:
        """Return the packed ids of each word. The words must be distinct."""
        texts = words.to_numpy(zero_copy_only=False)
        slots = np.fromiter(map(hash, texts), np.int64, len(texts)) % len(self._places)
        indices = self._places[slots]
        misses = np.flatnonzero(pc.not_equal(self._words.take(indices), words))
        if len(misses):
            indices[misses] = len(self._words) + np.arange(len(misses))
            self._ids = pa.concat_arrays(
                [
                    self._ids,
                    pa.array([*map(self._work_out, texts[misses])], self._ids.type),
                ]
            )
            self._words = pa.concat_arrays([self._words, words.take(misses)])
            self._places[slots[misses]] = indices[misses]
        packed_ids = self._ids.take(indices)
        if self._words.nbytes + self._ids.nbytes > _WORD_BYTES:
            self._forget()
        return packed_ids

    def _forget(self) -> None:
        """Reset the cache to just the empty word, the sentinel that all unused slots point to."""
        self._words, self._ids = pa.array([""], pa.large_string()), pa.array(
            [b""], pa.large_binary()
        )
        self._places = np.zeros(4 * _REMEMBERED, np.int32)


class _Piece(_BoundedCache):
    """A lattice edge. Maps the preceding piece's text to whether the transition is valid under BPE."""

    __slots__ = ("text", "length", "score", "ids")


class _Window(_BoundedCache):
    """Matcher state: the suffixes that may still extend into pieces, longest first, and the ``pieces`` ending here.

    Maps a character to the next window.
    """

    __slots__ = ("open_ends", "pieces")


class PieceModel:
    """A tokenizer built from the contents of a SentencePiece ``.model`` file."""

    def __init__(self, model: bytes):
        self.vocabulary = vocabulary = Vocabulary(model)
        self.longest_piece = max(map(len, vocabulary.ids))
        self._beginnings = {
            piece[:length]
            for piece in vocabulary.ids
            for length in range(1, len(piece) + 1)
        }
        self._unknown_score = min(vocabulary.scores.values()) - _UNKNOWN_PENALTY
        self._lattice: list[dict] = []
        self._pieces = _BoundedCache(self._new_piece, self._lattice)
        self._windows = _BoundedCache(self._new_window, self._lattice)
        self._cuts = _build_byte_split_table(vocabulary.ids)
        self._heads, self._word_ids = _BoundedCache(
            self._read_head, [], _HEAD_ROOM
        ), _WordIdCache(self._read_word)
        self._spellings = pa.array(
            [*vocabulary.spellings, "\ufffd".encode()], pa.large_binary()
        )

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of a text, without BOS or EOS tokens."""
        return next(self.encode_all([text]))

    def encode_all(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """Yield the same ids as ``encode`` for each text, encoding each distinct word at most once per batch."""
        batch, batch_bytes = [], 0
        for text in texts:
            batch.append(self.vocabulary.prepare(text).encode())
            batch_bytes += len(batch[-1])
            if batch_bytes >= _BYTES_AT_ONCE:
                yield from self._encode_together(batch)
                batch, batch_bytes = [], 0
        yield from self._encode_together(batch)

    def decode(self, ids: ArrayLike) -> str:
        """Decode ids to text. Control ids are skipped; null or out-of-range ids and invalid UTF-8 become U+FFFD."""
        ids = np.asarray(ids, float)
        invalid_id = len(self._spellings) - 1
        tokens = self._spellings.take(
            np.where((ids >= 0) & (ids < invalid_id), ids, invalid_id).astype(np.intp)
        )
        return (
            _get_data_and_offsets(tokens)[0]
            .tobytes()
            .decode(errors="replace")
            .removeprefix(self.vocabulary.prefix)
        )

    def stream(self, characters: Iterable[str]) -> Iterator[int]:
        """Yield the best path's ids incrementally, once no later character can change them."""
        characters = iter(characters)
        for ids in self._search(lambda count: "".join(islice(characters, count))):
            yield from array("i", ids)

    def _encode_together(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        words, word_offsets = _split_into_words(texts, self._cuts)
        data, offsets = _get_data_and_offsets(
            self._word_ids.of(words.dictionary).take(words.indices)
        )
        for start, end in pairwise(offsets[word_offsets].tolist()):
            ids = data[start:end].view(np.int32)
            if not self.vocabulary.byte_ids:
                ids = ids[
                    (ids != self.vocabulary.unknown_id)
                    | (np.diff(ids, prepend=-1) != 0)
                ]
            yield ids

    def _search(self, read: Callable[[int], str]) -> Iterator[bytes]:
        """Yield packed ids as they are committed. ``read`` may return a short chunk only at the end of the input.

        ``last[i]`` is the final piece of the best path to the i-th boundary since the latest commit, and
        ``scores[i]`` is that path's score. Only paths to the starts of the window's open suffixes survive, and no such
        suffix is longer than the longest piece. Everything before the paths converge is committed and discarded.
        At the end of the input, only one path remains.
        """
        ids, window, last, scores = self._heads[read(_HEAD)]
        yield ids
        last, scores = [*last], [*scores]
        while chunk := read(self.longest_piece):
            window = self._advance(window, last, scores, chunk)
            if len(chunk) < self.longest_piece:
                break
            yield _commit_shared_prefix(window, last, scores)
        yield _pack_path_ids(last, len(last) - 1)

    def _advance(
        self, window: _Window, last: list[_Piece], scores: list[float], characters: str
    ) -> _Window:
        """Extend the best paths by ``characters``. BPE needs no scores because only one path is valid."""
        if self.vocabulary.is_bpe:
            for character in characters:
                window = window[character]
                for best_piece in window.pieces:
                    if (
                        best_piece.length == 1
                        or best_piece[last[-best_piece.length].text]
                    ):
                        last.append(best_piece)
                        break
            return window
        for character in characters:
            window, best_score = window[character], -math.inf
            for piece in window.pieces:
                if (
                    candidate_score := scores[-piece.length] + piece.score
                ) > best_score:
                    best_piece, best_score = piece, candidate_score
            last.append(best_piece)
            scores.append(best_score)
        return window

    def _read_head(
        self, _: dict, prefix: str
    ) -> tuple[bytes, _Window, tuple[_Piece, ...], tuple[float, ...]]:
        last, scores = [self._pieces[""]], [0.0]
        window = self._advance(self._windows[""], last, scores, prefix)
        return (
            _commit_shared_prefix(window, last, scores),
            window,
            tuple(last),
            tuple(scores),
        )

    def _read_word(self, word: str) -> bytes:
        return b"".join(self._search(StringIO(word).read))

    def _new_piece(self, _: dict, text: str) -> _Piece:
        vocabulary = self.vocabulary
        piece = _Piece(self._may_follow, self._lattice)
        piece.text, piece.length, piece.score = (
            text,
            len(text),
            vocabulary.scores.get(text, self._unknown_score),
        )
        if text not in vocabulary.ids and vocabulary.byte_ids:
            ids = [vocabulary.byte_ids[byte] for byte in text.encode()]
        else:
            ids = [vocabulary.ids.get(text, vocabulary.unknown_id)]
        piece.ids = array("i", ids).tobytes()
        return piece

    def _may_follow(self, piece: _Piece, previous_text: str) -> bool:
        return self.vocabulary.stay_apart(previous_text, piece.text)

    def _new_window(self, _: dict, text: str) -> _Window:
        suffixes = [text[start:] for start in range(len(text))]
        window = _Window(self._next_window, self._lattice)
        window.open_ends = [
            *(suffix for suffix in suffixes if suffix in self._beginnings),
            "",
        ]
        window.pieces = [
            self._pieces[s] for s in suffixes if s in self.vocabulary.ids or len(s) == 1
        ]
        return window

    def _next_window(self, window: _Window, character: str) -> _Window:
        extended = (suffix + character for suffix in window.open_ends)
        return self._windows[
            next(
                (suffix for suffix in extended if suffix in self._beginnings), character
            )
        ]


def _commit_shared_prefix(
    window: _Window, last: list[_Piece], scores: list[float]
) -> bytes:
    """Remove the prefix shared by all surviving paths and return its packed ids."""
    boundary = _meeting_point(last, window)
    ids = _pack_path_ids(last, boundary)
    del last[:boundary], scores[:boundary]
    return ids


def _meeting_point(last: list[_Piece], window: _Window) -> int:
    """Return the latest boundary shared by all surviving paths."""
    boundaries = {len(last) - 1 - len(suffix) for suffix in window.open_ends}
    while len(boundaries) > 1:
        latest = max(boundaries)
        boundaries.remove(latest)
        boundaries.add(latest - last[latest].length)
    return boundaries.pop()


def _pack_path_ids(last: list[_Piece], boundary: int) -> bytes:
    """Backtrack from ``boundary`` and pack the ids as bytes, which are compact and concatenate without decoding."""
    path_ids = []
    while boundary:
        piece = last[boundary]
        path_ids.append(piece.ids)
        boundary -= piece.length
    path_ids.reverse()
    return b"".join(path_ids)


def _get_data_and_offsets(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of an unsliced Arrow array as NumPy views."""
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(values) + 1)
    return np.frombuffer(data_buffer, np.uint8, offsets[-1]), offsets


def _build_byte_split_table(pieces: Collection[str]) -> np.ndarray:
    """Build a lookup table of the UTF-8 byte pairs that are safe to split, as no piece or character contains them."""
    split_table = np.ones((256, 256), bool)
    split_table[:, 0x80:0xC0] = False
    for pair in {pair for piece in pieces for pair in pairwise(piece.encode())}:
        split_table[pair] = False
    return split_table


def _split_into_words(
    texts: list[bytes], split_table: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts using ``split_table``. Return the words, and each text's word offset followed by the word count."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    text_offsets = np.cumsum([0, *map(len, texts)])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = split_table[data[:-1], data[1:]]
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return words.dictionary_encode(), np.searchsorted(offsets, text_offsets)
