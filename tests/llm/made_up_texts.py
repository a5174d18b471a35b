"""Synthetic text generators for three artificial languages, plus edge-case texts."""

from __future__ import annotations

from random import Random

SYLLABLES = {
    "aa": "ka ru mi to ne sa lo pe di wu".split(),
    "bb": "schö gen ver bar ich ung eck tz äu rf".split(),
    "cc": "ля по ве ки ра ст ню же об ум".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "\x00",
    "12 345",
    "?! ...",
    "ÀÉ İstanbul ΟΔΟΣ é     😀 汉字",
    "a" * 70_000,
    "b c " * 20_000,
    "line\n" * 5_000,
]


def words(seed: int, n_words: int, language: str = "aa") -> list[str]:
    rng = Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def prose(seed: int, n_lines: int = 4, language: str = "aa") -> str:
    lines = (
        words(seed * 1000 + n, 12 + (seed + n) % 20, language) for n in range(n_lines)
    )
    return "\n".join(" ".join(line).capitalize() + "." for line in lines)


def replace_random_words(original: list[str], seed: int, n_edits: int) -> str:
    edit_positions = set(Random(seed).sample(range(len(original)), n_edits))
    return " ".join(
        f"e{seed}x{n}" if n in edit_positions else word
        for n, word in enumerate(original)
    )
