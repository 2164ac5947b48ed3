"""Text analysis as column expressions: tokens, stop words, stemming, n-grams.

The analyzers are fixed here:

* tokens: the lower-cased text split into maximal runs of Unicode letters and
  digits, numbered from 0;
* English terms: tokens without stop words (positions keep their gaps), and
  tokens of three or more characters reduced by plural suffix rules;
* shingles: unstemmed tokens plus space-joined pairs of neighbours;
* n-grams: every run of 3 or 4 code points of the whole lower-cased value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from .columns import as_col

TOKEN_PATTERN = r"[\p{L}\p{N}]+"

# English stop words removed from word terms (and from analyzed query text).
STOP_WORDS = (
    "a an and are as at be but by for if in into is it no not of on or such that "
    "the their then there these they this to was will with"
).split()


def tokens(text) -> Column:
    """Array of lower-cased letter/digit runs; NULL text gives NULL."""
    return F.regexp_extract_all(F.lower(as_col(text)), F.lit(TOKEN_PATTERN), 0)


def is_stop_word(token) -> Column:
    return as_col(token).isin(STOP_WORDS)


def stem(token) -> Column:
    """Plural suffix rules on tokens of three or more code points; the first
    rule that fits applies:

    * ends in ``ies`` but not ``eies`` or ``aies``: ``ies`` becomes ``y``;
    * ends in ``es`` but not ``aes``, ``ees`` or ``oes``: drop the ``s``;
    * ends in ``s`` but not ``us`` or ``ss``: drop the ``s``.
    """
    t = as_col(token)
    n = F.length(t)
    drop_s = F.substring(t, F.lit(1), n - 1)
    return (
        F.when(n < 3, t)
        .when(t.endswith("ies") & ~t.endswith("eies") & ~t.endswith("aies"),
              F.concat(F.substring(t, F.lit(1), n - 3), F.lit("y")))
        .when(t.endswith("es") & ~t.endswith("aes") & ~t.endswith("ees") & ~t.endswith("oes"), drop_s)
        .when(t.endswith("s") & ~t.endswith("us") & ~t.endswith("ss"), drop_s)
        .otherwise(t)
    )


def ngrams(value, sizes=(3, 4)) -> Column:
    """Array of all runs of ``sizes`` consecutive code points of the lower-cased
    value (spaces and punctuation kept); shorter values give an empty array."""
    v = F.lower(as_col(value))
    n = F.coalesce(F.length(v), F.lit(0))
    parts = []
    for k in sizes:
        parts.append(
            F.when(n >= k, F.transform(F.sequence(F.lit(1), n - (k - 1)), lambda i: F.substring(v, i, k)))
            .otherwise(F.array().cast("array<string>"))
        )
    return F.array_distinct(F.concat(*parts)) if len(parts) > 1 else parts[0]


def glob_to_like(glob: str) -> str:
    """Translate a wildcard pattern (``*`` any run, ``?`` one character) into a
    SQL LIKE pattern, escaping LIKE's own special characters."""
    out = []
    for ch in glob:
        if ch == "*":
            out.append("%")
        elif ch == "?":
            out.append("_")
        elif ch in "%_\\":
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "".join(out)
