"""The byte-level pre-tokenization regex, compiled into a deterministic finite-state transducer.

The pattern splits text into contractions, runs of letters, digits or symbols (each with an optional
leading space), and runs of whitespace. Each character is represented as a state transition map.
Because these maps compose, a parallel prefix scan computes the state before each character without
a per-character loop. See Mytkowicz, Musuvathi and Schulte, "Data-parallel finite-state machines"
(2014).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import pre_tokenizers

# The regex that the transducer implements.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Character classes. A marker (_MARK) is an invalid UTF-8 byte and always forms its own word.
_CLASSES = range(11)
_MARK, _SPACE, _BLANK, _DIGIT, _SIGN, _QUOTE, _LETTER, _S_T_M_D, _R_V, _L, _E = _CLASSES
_SPECIAL_CHARACTER_CLASSES = {
    " ": _SPACE,
    "'": _QUOTE,
    "stmd": _S_T_M_D,
    "rv": _R_V,
    "l": _L,
    "e": _E,
}

# Transducer states, describing the part of the current word consumed so far.
_STATES = range(9)
(
    _DONE,
    _LETTERS,
    _DIGITS,
    _SIGNS,
    _ON_SPACE,
    _ON_BLANK,
    _ON_QUOTE,
    _WANTS_E,
    _WANTS_L,
) = _STATES

# Boundary flags emitted by a transition: a word starts at the current or the previous character.
_CUT_HERE, _CUT_BEFORE = 1, 2

# Long streams are scanned in windows of this many bytes.
WINDOW_BYTES = 1 << 21


def _transition(state: int, char_class: int) -> tuple[int, int]:
    """Return the next state and the emitted boundary flags."""
    start_state = (_DONE, _ON_SPACE, _ON_BLANK, _DIGITS, _SIGNS, _ON_QUOTE, _LETTERS)[
        min(char_class, _LETTER)
    ]
    run_state = _SIGNS if char_class == _QUOTE else start_state
    if state in (_ON_SPACE, _ON_BLANK):
        if char_class in (_MARK, _SPACE, _BLANK):
            return start_state, _CUT_HERE * (char_class == _MARK)
        return (
            (run_state, _CUT_BEFORE)
            if state == _ON_SPACE
            else (start_state, _CUT_BEFORE | _CUT_HERE)
        )
    if state == _ON_QUOTE:
        contraction_states = {_S_T_M_D: _DONE, _R_V: _WANTS_E, _L: _WANTS_L}
        return (
            (contraction_states[char_class], 0)
            if char_class in contraction_states
            else _transition(_SIGNS, char_class)
        )
    if state in (_WANTS_E, _WANTS_L):
        if char_class == (_E if state == _WANTS_E else _L):
            return _DONE, 0
        next_state, boundary_flags = _transition(_LETTERS, char_class)
        return next_state, boundary_flags | _CUT_BEFORE
    return (state, 0) if state == run_state != _DONE else (start_state, _CUT_HERE)


class WordSplitter:
    """Splits text into words using precomputed transition tables and a character class cache."""

    def __init__(self, window_bytes: int = WINDOW_BYTES):
        self._window_bytes = window_bytes
        transitions = np.array(
            [
                [_transition(state, char_class) for state in _STATES]
                for char_class in _CLASSES
            ]
        )
        # Chunks of any length produce only a few distinct state maps, so each map is identified
        # by its index. Single-character maps come first.
        state_maps = [tuple(row) for row in transitions[:, :, 0].tolist()]
        for first in state_maps:
            composed_maps = (
                _compose_transitions(first, second)
                for second in state_maps[: len(_CLASSES)]
            )
            state_maps.extend(
                [
                    state_map
                    for state_map in dict.fromkeys(composed_maps)
                    if state_map not in state_maps
                ]
            )
        self._composition = _PairTable(
            [
                [state_maps.index(_compose_transitions(a, b)) for b in state_maps]
                for a in state_maps
            ]
        )
        self._exit_state = _PairTable(state_maps)
        self._cuts = _PairTable(transitions[:, :, 1])
        self._classes = np.full(0x110000, len(_CLASSES), np.uint8)
        self._classes[0xDC80:0xDD00] = _MARK

    def words(self, stream: bytes) -> Iterator[pa.DictionaryArray]:
        """Yield batches of words, in order, from a UTF-8 `stream` that ends in a marker byte."""
        start, window_size = 0, self._window_bytes
        while start < len(stream):
            end = min(start + window_size, len(stream))
            while end < len(stream) and stream[end] & 0xC0 == 0x80:
                end += 1
            window = stream[start:end]
            offsets = self._word_starts(window)
            if end == len(stream):
                offsets = np.append(offsets, len(window))
            if len(offsets) == 1:
                window_size *= 2
                continue
            # The last word may extend past this window, so the next window starts at that word.
            start = start + int(offsets[-1])
            window_size = self._window_bytes
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(window)]
            words = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
            yield words.dictionary_encode()

    def _word_starts(self, window: bytes) -> np.ndarray:
        char_classes = self._classes_of(window)
        boundary_flags = self._cuts(char_classes, self._entry_states(char_classes))
        is_start = (boundary_flags & _CUT_HERE).view(bool)
        is_start[:-1] |= boundary_flags[1:] >= _CUT_BEFORE
        char_offsets = np.flatnonzero(np.frombuffer(window, np.uint8) & 0xC0 != 0x80)
        return char_offsets.take(np.flatnonzero(is_start))

    def _entry_states(self, chunk_maps: np.ndarray) -> np.ndarray:
        """Compute the state before each chunk with a recursive prefix scan over the state maps."""
        states = np.full(len(chunk_maps), _DONE, np.uint8)
        if len(chunk_maps) > 1:
            pair_maps = chunk_maps[::2].copy()
            left_maps = chunk_maps[:-1:2]
            pair_maps[: len(left_maps)] = self._composition(left_maps, chunk_maps[1::2])
            states[::2] = self._entry_states(pair_maps)
            states[1::2] = self._exit_state(left_maps, states[:-1:2])
        return states

    def _classes_of(self, window: bytes) -> np.ndarray:
        utf32_bytes = window.decode(errors="surrogateescape").encode(
            "utf-32-le", "surrogatepass"
        )
        code_points = np.frombuffer(utf32_bytes, np.uint32)
        char_classes = self._classes.take(code_points)
        if char_classes.max() < len(_CLASSES):
            return char_classes
        for code_point in np.unique(
            code_points[char_classes == len(_CLASSES)]
        ).tolist():
            self._classes[code_point] = _classify_character(chr(code_point))
        return self._classes.take(code_points)


class _PairTable:
    """A vectorized 2D lookup table indexed by two byte arrays."""

    def __init__(self, rows):
        self._values = np.zeros((len(rows), 256), np.uint8)
        self._values[:, : len(rows[0])] = rows

    def __call__(
        self, row_indices: np.ndarray, column_indices: np.ndarray
    ) -> np.ndarray:
        return self._values.take(row_indices.astype(np.uint16) << 8 | column_indices)


def _compose_transitions(first: tuple, second: tuple) -> tuple:
    return tuple(second[state] for state in first)


def _classify_character(character: str) -> int:
    """Return a character's class, probing the tokenizers library to match its Unicode version."""
    for members, char_class in _SPECIAL_CHARACTER_CLASSES.items():
        if character in members:
            return char_class
    pre_tokenize = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
    class_by_probe = {"a": _LETTER, "0": _DIGIT, "\n": _BLANK}
    return next(
        (
            char_class
            for probe, char_class in class_by_probe.items()
            if len(pre_tokenize(probe + character)) == 1
        ),
        _SIGN,
    )
