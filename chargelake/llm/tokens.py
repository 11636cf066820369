"""Vectorized tokenization and case-insensitive hashing of words, numbers and symbols over UTF-16 code units."""

import numpy as np

SEPARATOR, LETTER, DIGIT, SIGN, SURROGATE = range(5)

# Single-character tokens: unit symbols, and characters of scripts written without spaces.
_SYMBOLS = "$€£¥%°"
_UNSPACED_SCRIPTS = range(0x3040, 0xA000)

_HASH_BASE = 0x2545F4914F6CDD1D
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)


def _character_class(character: str) -> int:
    if (
        character in _SYMBOLS
        or ord(character) in _UNSPACED_SCRIPTS
        and character.isalpha()
    ):
        return SIGN
    if "\ud800" <= character <= "\udfff":
        return SURROGATE
    return (
        LETTER if character.isalpha() else DIGIT if character.isdigit() else SEPARATOR
    )


def _table(func, dtype: type) -> np.ndarray:
    return np.fromiter(map(func, map(chr, range(2**16))), dtype)


_CHARACTER_CLASS_TABLE = _table(_character_class, np.uint8)
_CASEFOLD_TABLE = _table(lambda character: ord(character.casefold()[0]), np.uint16)
_IS_UPPERCASE_TABLE = _table(str.isupper, bool)


def tokenize_and_hash(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's hash, its character class, and whether it starts with an uppercase letter.

    A token is a single symbol or a run of one character class. A period or comma between digits is part of the number.
    """
    code_units = np.frombuffer(
        f" {text} ".replace("ß", "ss").encode("utf-16-le"), np.uint16
    )
    classes = _CHARACTER_CLASS_TABLE.take(code_units)
    is_digit = classes == DIGIT
    if is_digit.any():
        unpadded = code_units[1:-1]
        classes[1:-1][
            is_digit[:-2]
            & is_digit[2:]
            & ((unpadded == ord(".")) | (unpadded == ord(",")))
        ] = DIGIT

    boundaries = np.flatnonzero((classes[1:] != classes[:-1]) | (classes[1:] == SIGN))
    token_indices = np.flatnonzero(classes.take(boundaries + 1))
    starts = boundaries.take(token_indices)
    ends = boundaries.take(token_indices + 1)

    # Each token's polynomial hash is a difference of prefix sums, normalized to position 0.
    prefix_sums = np.cumsum(
        _CASEFOLD_TABLE.take(code_units)
        * np.cumprod(np.full(len(code_units), _HASH_BASE, np.uint64))
    )
    hashes = (prefix_sums.take(ends) - prefix_sums.take(starts)) * np.cumprod(
        np.full(len(code_units), _HASH_BASE_INVERSE, np.uint64)
    ).take(starts)
    hashes ^= hashes >> np.uint64(29)
    return (
        hashes.view(np.int64),
        classes.take(ends),
        _IS_UPPERCASE_TABLE.take(code_units.take(starts + 1)),
    )
