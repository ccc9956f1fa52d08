"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sylvamix.runtime import create_small_dataframe

SYLLABLES = {
    "aa": ["ka", "to", "mi", "ru", "ne", "so", "ha", "yu"],
    "bb": ["sch", "ung", "ber", "ein", "lich", "ät", "zw", "pf"],
    "cc": ["да", "ко", "ли", "ну", "ст", "вы", "ре", "жи"],
}
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "id key hash range position size count value col pos batch owner version place tile word words "
    "digest bucket lowest high low row seat found wanted features quality _range _hash a.b"
).split()


def prose(seed: int, n_words: int = 60, language: str = "aa") -> str:
    """Generate sentences of synthetic words, deterministically for a given `seed`."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = (" ".join(words[start : start + 10]) for start in range(0, n_words, 10))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    """Apply `n_edits` random word substitutions, deletions or insertions to `text`."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        new_word = f"new{rng.randrange(10**9)}"
        words[i : i + 1] = rng.choice([[new_word], [], [new_word, words[i]]])
    return " ".join(words)


def replaced(text: str, n_words: int, seed: int) -> str:
    """Replace exactly `n_words` randomly chosen words in `text` with new words."""
    rng = random.Random(f"replaced {seed}")
    words = text.split()
    for i in rng.sample(range(len(words)), n_words):
        words[i] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


LONG_TEXT = "\n".join(prose(seed, 50) for seed in range(1000, 4000))
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n\n"),
    (904, "123 !!! 🌲"),
    (905, LONG_TEXT),
    (906, "A repeated row of İstanbul, ǅ and \x00."),
    (906, "A repeated row of İstanbul, ǅ and \x00."),
    (None, "A row without any id at all."),
    (None, None),
    (-(2**63), "The smallest id that there is."),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a (`doc_id`, `text`) DataFrame that is evaluated in tasks, not by the optimizer."""
    return create_small_dataframe(spark, rows, "doc_id bigint, text string").coalesce(4)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a column for each of `CONFLICTING_COLUMN_NAMES`, with its own name as the value."""
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def collect_without_clashing_columns(df: DataFrame) -> list[dict]:
    """Collect rows and drop the conflicting columns, asserting that they are unchanged."""
    rows = df.toArrow().to_pylist()
    assert len(set(df.columns)) == len(df.columns)
    assert all(
        [row.pop(name) for name in CONFLICTING_COLUMN_NAMES] == CONFLICTING_COLUMN_NAMES
        for row in rows
    )
    return rows
