"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

DOCS_SCHEMA = "doc_id long, text string"


def generate_text(seed: int, num_words: int, letters: str = "aeioubdklmnrst") -> str:
    """Generate random space-separated words. In practice, different seeds share no word sequences."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def edited(text: str, *positions: int, replacement: str = "changed") -> str:
    """Return ``text`` with the words at ``positions`` replaced."""
    return " ".join(
        replacement if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return {node: min(component) for node, component in components.items()}
