from __future__ import annotations

import random


def prose(seed: int, n: int) -> str:
    """Invented words that only this test uses."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n))
