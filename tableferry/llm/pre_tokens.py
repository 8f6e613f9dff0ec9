"""Vectorized pre-tokenization: split texts into the units byte-level BPE encodes independently."""

import sys

import numpy as np
import pyarrow as pa
import tiktoken

from tableferry.llm.batches import flatten_bytes, to_binary_array

# The split regex the public byte-level rank files assume. ``pre_tokenize`` reproduces its matches.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


def character_classes() -> np.ndarray:
    """Classify every code point using tiktoken's Unicode tables, which differ from Python's."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = code_points.tobytes().decode("utf-32-le", errors="ignore")
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    classes = np.full(len(code_points), _OTHER, np.uint8)
    for class_id, pattern in (
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
        (_SPACE, r"\s"),
    ):
        encoding = tiktoken.Encoding(
            "", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        classes[_code_points(bytes(encoding.encode_ordinary(all_chars)))] = class_id
    return classes


def pre_tokenize(texts: pa.Array, classes: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Return a flat binary array of all pre-tokens and the pre-token count for each text."""
    data, offsets = flatten_bytes(texts)
    byte_classes = classes.take(data)
    non_ascii = np.flatnonzero(data >= 0x80)
    is_lead_byte = data[non_ascii] >= 0xC0
    byte_classes[non_ascii] = classes[_code_points(data[non_ascii].tobytes())][
        np.cumsum(is_lead_byte) - 1
    ]

    # A pre-token starts at the beginning of each text and wherever the character class changes.
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[offsets] = True
    is_token_start = is_text_start.copy()
    is_token_start[1:-1] |= byte_classes[1:] != byte_classes[:-1]

    # Split off the last whitespace character before non-whitespace. An ASCII space prefixes the
    # next pre-token; any other whitespace character becomes its own pre-token.
    is_space = byte_classes == _SPACE
    last_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_text_start[1:-1])
    is_token_start[last_spaces[data[last_spaces] == ord(" ")] + 1] = False
    while (is_continuation := data[last_spaces] >> 6 == 0b10).any():
        last_spaces -= is_continuation
    is_token_start[last_spaces] = True

    # An apostrophe that starts a pre-token merges with a contraction suffix, which ends the token.
    apostrophes = np.flatnonzero(is_token_start[:-1] & (data == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for step, byte in enumerate(suffix, start=1):
            matches = matches[~is_text_start[matches + step]]
            matches = matches[data[matches + step] == byte]
        is_token_start[matches + 1], is_token_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )

    token_offsets = np.flatnonzero(is_token_start)
    return to_binary_array(data, token_offsets), np.diff(
        np.searchsorted(token_offsets, offsets)
    )


def _code_points(encoded: bytes) -> np.ndarray:
    return np.frombuffer(encoded.decode().encode("utf-32-le"), "<u4")
