"""Scalar column rules applied while normalizing events.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

NUL = "\u0000"
REPLACEMENT = "�"

#: Texts may have any length, and NaN or Infinity are no JSON.
JSON_OPTIONS = {"maxStringLen": str(2**31 - 1), "allowNonNumericNumbers": "false"}


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def truncate(c, n: int) -> Column:
    """First ``n`` code points of a string (NULL stays NULL)."""
    return F.substring(as_col(c), 1, n)


def replace_nul(c) -> Column:
    """Replace each U+0000 by U+FFFD, which text columns cannot store."""
    return F.replace(as_col(c), F.lit(NUL), F.lit(REPLACEMENT))


def empty_to_null(c) -> Column:
    """An empty string becomes NULL; white space is kept."""
    return F.nullif(as_col(c), F.lit(""))


def clean_text(c) -> Column:
    """Free text as stored: NULs replaced, empty strings NULL."""
    return empty_to_null(replace_nul(c))


def label_names(c) -> Column:
    """Label objects to names in order, repeats kept; each name cleaned and cut
    to 50 code points, an empty or NULL name giving a NULL element."""
    return F.transform(as_col(c), lambda lab: empty_to_null(truncate(replace_nul(lab["name"]), 50)))


def parse_utc(c) -> Column:
    """ISO-8601 text to a timestamp; unparseable text and NULL give NULL.

    The archive's times carry an explicit ``Z`` zone, so the instant does not
    depend on the session time zone."""
    return F.try_to_timestamp(as_col(c))


def natural_sort_key(c) -> Column:
    """Sort key that orders names with maximal digit runs compared as numbers
    and other characters by code point (``...-9-...`` before ``...-10-...``).

    Each digit run becomes one element (its value, via length and digits
    without leading zeros); every other character becomes its own element."""
    tokens = F.regexp_extract_all(as_col(c), F.lit("([0-9]+|[^0-9])"), 1)

    def element(t):
        is_digits = t.rlike("^[0-9]")
        stripped = F.regexp_replace(t, "^0+", "")
        return F.struct(
            F.when(is_digits, F.lit("0")).otherwise(t).alias("c"),
            F.when(is_digits, F.length(stripped)).otherwise(F.lit(0)).alias("n"),
            F.when(is_digits, stripped).otherwise(F.lit("")).alias("d"),
        )

    return F.transform(tokens, element)


def day_bucket(ts) -> Column:
    """UTC calendar day of a timestamp, as a DATE, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(as_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def calendar_bucket(ts, unit: str) -> Column:
    """Start of the UTC calendar ``day``, ``month`` or ``year`` holding ``ts``."""
    day = day_bucket(ts)
    if unit == "day":
        return day
    if unit == "month":
        return F.trunc(day, "MM")
    if unit == "year":
        return F.trunc(day, "YEAR")
    raise ValueError(f"unknown calendar unit {unit!r}")


def epoch_millis(day) -> Column:
    """Epoch milliseconds of a DATE's UTC midnight."""
    return F.unix_date(as_col(day)).cast("bigint") * F.lit(86_400_000)


def single_json_object(text) -> F.Column:
    """The text written anew when it is exactly one JSON object, else NULL.

    A parser stops at the end of the first value and so misses what follows.
    Here the text is parsed as the only element of an array and as the only
    field of an object: no trailing text is valid in both."""
    element = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", JSON_OPTIONS)
    field = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "map<string,string>", JSON_OPTIONS)
    one = F.when((F.size(element) == 1) & (F.size(field) == 1), F.get(element, F.lit(0)))
    return F.when(F.ltrim(text).startswith("{"), one)


def utc_text(ts) -> Column:
    """A timestamp as UTC text without zone, such as 2023-08-03T10:22:11, then
    any fraction without trailing zeros."""
    seconds = F.unix_micros(as_col(ts)).cast("decimal(20,0)") / F.lit(1_000_000).cast("decimal(7,0)")
    utc = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))
    return F.replace(utc.cast("string"), F.lit(" "), F.lit("T"))


def json_row(schema) -> Column:
    """A row of ``schema`` as a JSON object: nulls kept, times as UTC text, and
    ``reactions``, which tables hold as JSON text, as an object."""
    def value(field):
        if field.name == "reactions":
            return F.try_parse_json(field.name)
        return utc_text(field.name) if field.dataType.typeName() == "timestamp" else F.col(field.name)

    return F.to_json(F.struct(*[value(f).alias(f.name) for f in schema]), {"ignoreNullFields": "false"})


def exact_sum(c) -> Column:
    """Sum in whole trillionths: equal values give equal sums in whatever order
    they are added, which sums of doubles don't."""
    return F.sum(F.round(as_col(c) * F.lit(1e12)).cast("bigint")).cast("double") / F.lit(1e12)


def exact_mean(c) -> Column:
    """Mean by :func:`exact_sum`."""
    return exact_sum(c) / F.count(as_col(c))
