"""Words as runs of letters, for the models that read texts word by word."""

from __future__ import annotations

import re

# Some numbers, such as fractions, count as word characters too; isalpha tells them apart.
LETTERS = re.compile(r"[^\W\d_]+")
# Longer runs of letters come in parts of this length.
LONGEST_WORD = 64


def words_of(text: str) -> list[str]:
    """Runs of letters in lower case; very long runs come in parts."""
    found = LETTERS.findall(text.lower())
    if not all(map(str.isalpha, found)):
        found = [part for w in found for part in "".join(c if c.isalpha() else " " for c in w).split()]
    if max(map(len, found), default=0) <= LONGEST_WORD:
        return found
    return [w[i : i + LONGEST_WORD] for w in found for i in range(0, len(w), LONGEST_WORD)]
