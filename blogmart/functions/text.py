"""Text normalisation shared by the jobs: tokens, commenters and names.

All of these are native array and string expressions, evaluated per row on
the executors with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 32 ASCII punctuation characters, stripped from token edges.
ASCII_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_EDGE_SPACE = r"^\s+|\s+$"

# Author texts that stand for no particular person.
ANONYMOUS_AUTHORS = ("anonymous", "guest")


def strip_white(text: Column) -> Column:
    """Remove surrounding white space (not only spaces)."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def pieces(text: Column) -> Column:
    """Lower-case a text and split it on runs of white space, without empty pieces."""
    return F.filter(F.split(F.lower(text), r"\s+"), lambda t: t != "")


def edge_stripped(raw: Column) -> Column:
    """Every piece without the punctuation at its edges."""
    return F.transform(raw, lambda t: F.btrim(t, F.lit(ASCII_PUNCTUATION)))


def word_tokens(text: Column) -> Column:
    """Word tokens for counting: pieces with edge punctuation stripped, empties dropped."""
    return F.filter(edge_stripped(pieces(text)), lambda t: t != "")


def sentiment_tokens(text: Column) -> Column:
    """Tokens for lexicon lookup.

    Edge punctuation is stripped unless fewer than two code points would remain,
    which keeps emoticons such as ':)' whole.
    """
    return sentiment_tokens_of_pieces(pieces(text))


def sentiment_tokens_of_pieces(raw: Column) -> Column:
    """``sentiment_tokens`` for an already split array of pieces (one pass)."""
    def strip(t: Column) -> Column:
        core = F.btrim(t, F.lit(ASCII_PUNCTUATION))
        return F.when(F.length(core) < 2, t).otherwise(core)
    return F.transform(raw, strip)


def raw_pieces(lowered: Column) -> Column:
    """Split an already lower-cased text on white space, keeping the empty piece a
    leading or trailing space leaves.  Empty pieces carry no valence and no
    role and only ever sit at the ends, so scoring may skip removing them."""
    return F.split(lowered, r"\s+")


def commenter(author: Column) -> Column:
    """The person behind a comment: trimmed, lower-cased author text.

    NULL, empty, 'anonymous' and 'guest' name nobody and give NULL.
    """
    norm = F.lower(strip_white(author))
    return F.when(norm.isNotNull() & (norm != "") & ~norm.isin(*ANONYMOUS_AUTHORS), norm)


def name_key(name: Column) -> Column:
    """Normal form of a display name: trimmed, inner white space collapsed, lower case."""
    return F.lower(F.regexp_replace(strip_white(name), r"\s+", " "))


def id_text(col: Column) -> Column:
    """Decimal text of an integer id (NULL stays NULL)."""
    return col.cast("string")
