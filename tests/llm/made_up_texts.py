"""Invented texts for the tests of the corpus operators."""

from __future__ import annotations

import random
import string


def prose(seed: int, words: int) -> str:
    """Invented words; different seeds share next to no sequence of five."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(string.ascii_lowercase, k=draw.randint(2, 8)))
                    for _ in range(words))
