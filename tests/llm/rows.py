"""Invented texts for the tests of the corpus operators."""

from __future__ import annotations

import random

WORDS = {
    "en": "the of and to in is that for it with house river garden winter people because through light water stone".split(),
    "de": "der die und zu in ist dass für es mit haus fluss garten winter leute weil durch licht wasser stein".split(),
    "fr": "le la et à dans est que pour il avec maison rivière jardin hiver gens parce travers lumière eau pierre".split(),
}


def prose(seed: int, n_words: int, lang: str = "en") -> str:
    """Sentences of random words, the same for the same seed."""
    draw, out = random.Random(f"{lang}{seed}"), []
    while len(out) < n_words:
        out += [*draw.choices(WORDS[lang], k=min(9, n_words - len(out)))]
        out[-1] += "."
    return " ".join(out)
