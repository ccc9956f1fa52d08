"""Expressions that split text into sentences and tokens. Text is never normalized."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_extract_all, split

from sylvamix.functions.columns import ColumnOrName, to_column

# The leading a-z is redundant, but avoids a Unicode category lookup for most characters.
TOKEN = r"[a-z\p{L}\p{N}]++"
WORD = r"\A[a-z\p{L}]{3,}+\z"

# Terminal punctuation (unless it follows a single initial), then closing quotes, whitespace and
# anything but a lowercase letter. Full-width East Asian punctuation needs no trailing whitespace.
SENTENCE_BREAK = (
    r"""(?<=[.!?…])(?<!\b\p{Lu}\.)["'”’»)\]]*+\s++(?!\p{Ll})|(?<=[。！？])"""
)


def tokens(text: ColumnOrName) -> Column:
    """Tokenize `text` into maximal runs of Unicode letters and numerals, in order."""
    return regexp_extract_all(text, lit(TOKEN), 0)


def sentences(text: ColumnOrName, breaks: str = SENTENCE_BREAK) -> Column:
    """Split `text` on the `breaks` regex, keeping sentences with at least one token, in order."""
    return F.filter(split(text, breaks), lambda sentence: sentence.rlike(TOKEN))


def is_word(token: ColumnOrName) -> Column:
    """Check whether `token` is alphabetic and at least three letters long."""
    return to_column(token).rlike(WORD)
