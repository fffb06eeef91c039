"""The byte-level pre-tokenization pattern, as a finite-state transducer over character classes.

The pattern splits a text into pieces: English contractions; runs of letters, digits or other
symbols, each with one optional leading space; and runs of whitespace. It uses one character of
lookahead, so a transition may also insert or remove the boundary before the previous character.
"""

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from tallyloom.llm.transducers import START, transduce

# Character classes. The letters in 's, 't, 'm, 'd, 're, 've and 'll have dedicated classes.
_CLASSES = _MARK, _DIGIT, _LETTER, _SPACE, _BLANK, _QUOTE, _STMD, _RV, _E, _L = range(
    10
)
_LITERAL_CLASSES = {
    " ": _BLANK,
    "'": _QUOTE,
    "stmd": _STMD,
    "rv": _RV,
    "e": _E,
    "l": _L,
}

_STATES = range(START, 9)
_MARKS, _DIGITS, _LETTERS, _SPACES, _ENDS_IN_BLANK, _QUOTED, _QUOTED_RV, _QUOTED_L = (
    _STATES[1:]
)

_CUT, _CUT_PREVIOUS, _JOIN_PREVIOUS = 1, 2, 4


@dataclass(frozen=True)
class PreTokenizer:
    classes: np.ndarray
    targets: np.ndarray
    outputs: np.ndarray

    def follow(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        return states * len(_CLASSES) + symbols

    def piece_starts(
        self, code_points: np.ndarray, text_starts: np.ndarray
    ) -> np.ndarray:
        """Return a boolean mask of the code points that start a piece."""
        outputs = transduce(self, self.classes[code_points], text_starts)
        is_start = (outputs & _CUT) != 0
        is_start[:-1] |= (outputs[1:] & _CUT_PREVIOUS) != 0
        is_start[:-1] &= (outputs[1:] & _JOIN_PREVIOUS) == 0
        return is_start


@cache
def compile_splitter() -> PreTokenizer:
    targets, outputs = zip(
        *(
            _transition(state, char_class)
            for state in _STATES
            for char_class in _CLASSES
        )
    )
    return PreTokenizer(
        _build_character_classes(), np.array(targets), np.array(outputs, np.uint8)
    )


def _transition(state: int, char_class: int) -> tuple[int, int]:
    run_state = {
        _MARK: _MARKS,
        _QUOTE: _MARKS,
        _DIGIT: _DIGITS,
        _SPACE: _SPACES,
        _BLANK: _ENDS_IN_BLANK,
    }
    run_state = run_state.get(char_class, _LETTERS)
    new_piece_state = _QUOTED if char_class == _QUOTE else run_state

    if state in (_SPACES, _ENDS_IN_BLANK):
        if run_state in (_SPACES, _ENDS_IN_BLANK):
            return run_state, 0
        # Split off the last whitespace: a space prefixes the next piece, any other is its own piece.
        if state == _ENDS_IN_BLANK:
            return run_state, _CUT_PREVIOUS
        return new_piece_state, _CUT_PREVIOUS | _CUT
    if state == _QUOTED and char_class == _STMD:
        return START, 0
    if state == _QUOTED and char_class in (_RV, _L):
        return _QUOTED_RV if char_class == _RV else _QUOTED_L, _CUT
    if (state, char_class) in ((_QUOTED_RV, _E), (_QUOTED_L, _L)):
        return START, _JOIN_PREVIOUS
    current_run = {_QUOTED: _MARKS, _QUOTED_RV: _LETTERS, _QUOTED_L: _LETTERS}.get(
        state, state
    )
    return (run_state, 0) if run_state == current_run else (new_piece_state, _CUT)


def _build_character_classes() -> np.ndarray:
    """Map every code point to its class, according to the tokenizer's own Unicode version."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    probe_chars = {"a": _LETTER, "1": _DIGIT, "!": _MARK, "\t": _SPACE}
    classes = np.full(sys.maxunicode + 1, _MARK, np.uint8)

    runs = [(code_point, code_point + 1) for code_point in range(0x100)]
    for block_start in [
        *range(0x100, 0xD800, 0x100),
        *range(0xE000, len(classes), 0x100),
    ]:
        pieces = split("".join(map(chr, range(block_start, block_start + 0x100))))
        runs += [(block_start + start, block_start + end) for _, (start, end) in pieces]
    for start, end in runs:
        classes[start:end] = next(
            k for c, k in probe_chars.items() if len(split(c + chr(start))) == 1
        )
    for characters, char_class in _LITERAL_CLASSES.items():
        classes[list(characters.encode())] = char_class
    return classes
