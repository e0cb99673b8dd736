r"""Vectorized pre-tokenization of text batches for byte-level BPE.

Each special token is one word, and the text between special tokens is split into matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
import sys
from itertools import pairwise

import numpy as np
import regex

OTHER, LETTER, NUMBER, SPACE = range(4)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Characters with the Unicode White_Space property.
WHITE_SPACE = r"\t-\r \x85\xa0  -     　"
# Letters and numbers assigned after Unicode 16, which the `tokenizers` library treats as symbols.
POST_UNICODE_16_RANGES = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
    1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""


def build_character_class_table() -> np.ndarray:
    """Build a lookup table from code point to `LETTER`, `NUMBER`, `SPACE` or `OTHER`."""
    class_table = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    all_chars = (
        np.arange(len(class_table), dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    for char_class, pattern in (
        (LETTER, r"\p{L}"),
        (NUMBER, r"\p{N}"),
        (SPACE, WHITE_SPACE),
    ):
        for match in regex.finditer(f"[{pattern}]+", all_chars):
            class_table[match.start() : match.end()] = char_class
    for hex_range in POST_UNICODE_16_RANGES.split():
        bounds = [int(bound, 16) for bound in hex_range.split("-")]
        class_table[bounds[0] : bounds[-1] + 1] = OTHER
    return class_table


def find_word_offsets(
    data: np.ndarray,
    offsets: np.ndarray,
    class_table: np.ndarray,
    special_tokens: dict[str, int],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the words' byte offsets in UTF-8 texts, and the special tokens' word indices and ids."""
    text_bytes = data.tobytes()
    code_points = np.frombuffer(text_bytes.decode().encode("utf-32-le"), "<u4")
    byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    starts, ends, token_ids = _find_special_tokens(text_bytes, offsets, special_tokens)

    is_boundary = np.zeros(len(byte_offsets), bool)
    is_boundary[byte_offsets.searchsorted(np.concatenate([offsets, starts, ends]))] = (
        True
    )
    is_start = _find_word_starts(
        code_points, class_table.take(code_points), is_boundary
    )
    for start, end in byte_offsets.searchsorted(np.column_stack([starts, ends])):
        is_start[start + 1 : end] = False
    word_offsets = byte_offsets[is_start]
    return word_offsets, word_offsets.searchsorted(starts), token_ids


def _find_word_starts(
    code_points: np.ndarray, char_classes: np.ndarray, is_boundary: np.ndarray
) -> np.ndarray:
    """Return a mask of word starts, including the end position. Words never cross a boundary."""
    is_start = is_boundary.copy()
    # The last whitespace character before a word is its own word, unless it is a plain space,
    # which becomes that word's prefix.
    is_last_space = (
        (char_classes[:-1] == SPACE) & (char_classes[1:] != SPACE) & ~is_boundary[1:-1]
    )
    is_start[1:-1] |= (char_classes[:-1] != char_classes[1:]) & ~(
        is_last_space & (code_points[:-1] == ord(" "))
    )
    is_start[:-2] |= is_last_space

    apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    return is_start


def _find_special_tokens(
    text_bytes: bytes, offsets: np.ndarray, special_tokens: dict[str, int]
) -> np.ndarray:
    """Return the starts, ends and ids of special tokens, using leftmost-longest matching."""
    token_ids = {
        token.encode(): token_id
        for token, token_id in special_tokens.items()
        if token.encode() in text_bytes
    }
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(token_ids, key=len, reverse=True)))
    )
    matches = [
        (*match.span(), token_ids[match[0]])
        for start, end in pairwise(offsets if token_ids else ())
        for match in pattern.finditer(text_bytes, start, end)
    ]
    return np.array(matches, np.int64).reshape(-1, 3).T
