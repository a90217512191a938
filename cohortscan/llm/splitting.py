"""Pre-tokenize texts with a vocabulary's split pattern, matching tiktoken's boundaries.

The ``regex`` module uses a newer Unicode version than tiktoken, so it recognizes letters that
tiktoken does not. Unless masked, they would be split differently and produce different token ids.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

_WORD_CLASSES = r"\p{L}\p{M}\p{N}"
# No version of Unicode will assign this code point.
_UNASSIGNED = "\U0010ffff"
_SURROGATES = slice(0xD800, 0xE000)


def _build_new_unicode_class() -> str:
    """Build a character class of letters, marks and digits known to ``regex`` but not tiktoken."""
    code_points = np.delete(np.arange(0x110000, dtype="<u4"), _SURROGATES)
    word_chars = "".join(
        regex.findall(f"[{_WORD_CLASSES}]+", code_points.tobytes().decode("utf-32-le"))
    )
    # Without merges, the token ids are just the bytes of whatever matches the pattern.
    filter_encoding = tiktoken.Encoding(
        "sieve",
        pat_str=f"[^{_WORD_CLASSES}]",
        mergeable_ranks={bytes([value]): value for value in range(256)},
        special_tokens={},
    )
    new_code_points = np.array(
        [
            *map(
                ord,
                bytes(
                    filter_encoding.encode_ordinary(word_chars + _UNASSIGNED)
                ).decode(),
            )
        ]
    )
    char_ranges = np.split(
        new_code_points, np.flatnonzero(np.diff(new_code_points) > 1) + 1
    )
    return (
        "["
        + "".join(
            f"{chr(char_range[0])}-{chr(char_range[-1])}" for char_range in char_ranges
        )
        + "]"
    )


class PreTokenizer:
    """Splits texts by a pattern, treating characters that are too new for tiktoken as unassigned."""

    def __init__(self, pattern: str):
        self._pattern = regex.compile(pattern)
        self._recent = _build_new_unicode_class()

    def words(self, texts: pa.StringArray) -> Iterator[list[str]]:
        """Yield the pattern matches for each text. Texts must not be null."""
        new_char_flags = pc.match_substring_regex(texts, self._recent).to_pylist()
        for text, has_new_chars in zip(
            (text.as_py() for text in texts), new_char_flags
        ):
            if has_new_chars:
                masked = regex.sub(self._recent, _UNASSIGNED, text)
                yield [
                    text[slice(*match.span())]
                    for match in self._pattern.finditer(masked)
                ]
            else:
                yield self._pattern.findall(text)
