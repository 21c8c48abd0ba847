"""Small test corpora with many edge cases. All texts are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCS = "doc_id long, text string"

# Names that operators use for intermediate and output columns.
CLASHING_NAMES = (
    "block content count digest draw group_size hash ids kept length n_shingles node offset part parts"
    " position rank redacted row score shard size spans start task text_md5 unnumbered"
).split()

_SYLLABLES = "ba che di fo gu ka le mi no pu ra se ti vo wu zä ñe ço".split()


def random_text(seed: int, words: int) -> str:
    """Generate a text of ``words`` random words, each with one to three syllables."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


LONG_TEXT = random_text(0, 60_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "one"),
    (5, random_text(5, 80)),
    (5, random_text(5, 80)),
    (6, random_text(6, 80)),
    (6, random_text(7, 80)),
    (None, random_text(6, 80)),
    (None, None),
    (-8, "Zürich 東京 😀 it's\u00a0\u0000 fine"),
    (9, LONG_TEXT),
    (10, LONG_TEXT + " and a different end"),
]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a column for each name that the operators use, to test for name collisions."""
    return df.withColumns({name: F.lit(name) for name in CLASHING_NAMES})


def nulls_last_key(doc_id: int | None) -> tuple[bool, int]:
    """Return a sort key that orders document IDs ascending, with nulls last."""
    return doc_id is None, doc_id or 0
