"""Runs of letters in many texts at once, with their scripts."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

# Scripts by the code points at which their blocks begin; letters of other blocks count as OTHER.
OTHER, LATIN, GREEK, CYRILLIC, ARMENIAN, HEBREW, ARABIC, INDIC, SOUTH_EAST_ASIAN, GEORGIAN, HANGUL, KANA, HAN = range(13)
N_SCRIPTS = 13
SCRIPT_BEGINS = (
    (0x0000, LATIN), (0x02B0, OTHER), (0x0370, GREEK), (0x0400, CYRILLIC), (0x0530, ARMENIAN), (0x0590, HEBREW),
    (0x0600, ARABIC), (0x0780, OTHER), (0x08A0, ARABIC), (0x0900, INDIC), (0x0E00, SOUTH_EAST_ASIAN), (0x0F00, OTHER),
    (0x10A0, GEORGIAN), (0x1100, HANGUL), (0x1200, OTHER), (0x1780, SOUTH_EAST_ASIAN), (0x1800, OTHER),
    (0x1C80, CYRILLIC), (0x1C90, GEORGIAN), (0x1CC0, OTHER), (0x1E00, LATIN), (0x1F00, GREEK), (0x2000, OTHER),
    (0x3040, KANA), (0x3100, OTHER), (0x3130, HANGUL), (0x3190, OTHER), (0x31F0, KANA), (0x3200, OTHER),
    (0x3400, HAN), (0xA000, OTHER), (0xA720, LATIN), (0xA800, OTHER), (0xAC00, HANGUL), (0xD800, OTHER), (0xF900, HAN),
    (0xFB00, LATIN), (0xFB13, ARMENIAN), (0xFB1D, HEBREW), (0xFB50, ARABIC), (0xFE00, OTHER), (0xFE70, ARABIC),
    (0xFF00, LATIN), (0xFF66, KANA), (0xFFA0, HANGUL), (0xFFE0, OTHER), (0x20000, HAN), (0x32000, OTHER),
)


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """For each code point, whether it is a letter, and its lower-case form if that is one character."""
    characters = [chr(c) for c in range(0x110000)]
    lower = np.array([ord(x) if len(x := c.lower()) == 1 else ord(c) for c in characters[:0x20000]], dtype=np.uint32)
    return np.fromiter(map(str.isalpha, characters), dtype=bool, count=len(characters)), np.r_[lower, np.arange(0x20000, 0x110000, dtype=np.uint32)]


class LetterWords:
    """A block of texts as lower-case code points (``letters``, 0 for all others) and the words in it.

    ``offsets`` has where each text begins in code points; ``first`` the number
    of its first word; ``starts`` and ``ends`` the place of each word.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        is_letter, lower = _tables()
        self.characters = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
        before = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
        self.offsets = before[offsets]
        mask = is_letter[self.characters]
        self.letters = np.where(mask, lower[self.characters], np.uint32(0))
        begins, ends = mask.copy(), mask.copy()
        begins[1:] &= ~mask[:-1]
        ends[:-1] &= ~mask[1:]
        borders = self.offsets[(self.offsets > 0) & (self.offsets < len(mask))]
        begins[borders], ends[borders - 1] = mask[borders], mask[borders - 1]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.starts, self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def scripts(self) -> np.ndarray:
        """Script of each word, by its first letter."""
        begins, kinds = np.array(SCRIPT_BEGINS).T
        return kinds[np.searchsorted(begins, self.letters[self.starts], side="right") - 1]
