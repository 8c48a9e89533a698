"""Column expressions over free text: cleaning, normal forms and tokenizers.

All of them are Spark built-ins (JVM-side, inside whole-stage codegen); none
needs a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions import rules

# White space folded by agency-name normalization: space, tab, line breaks,
# vertical tab, form feed, no-break space, next line, line and paragraph separators.
_WHITESPACE_CLASS = "[ \\t\\n\\r\\u000B\\f\\u00A0\\u0085\\u2028\\u2029]"

# A term of free text is a maximal run of Unicode letters.
TERM_PATTERN = r"\p{L}+"


def col_of(c: str | Column) -> Column:
    """Column for a name taken from data; back-quoted so dots and spaces are literal."""
    if isinstance(c, Column):
        return c
    return F.col("`" + c.replace("`", "``") + "`")


def blank_to_null(c: str | Column) -> Column:
    """Trim U+0020 spaces at both ends; an empty result becomes NULL.

    Tabs, no-break spaces, line breaks, inner spaces and case are kept, so the
    expression is idempotent.
    """
    return F.nullif(F.trim(col_of(c)), F.lit(""))


def or_default(c: str | Column, default: str) -> Column:
    """Trimmed value, with NULL, empty or all-space text replaced by ``default``."""
    return F.coalesce(blank_to_null(c), F.lit(default))


def normal_name(c: str | Column) -> Column:
    """Normal form of a name: white space trimmed and collapsed to one space, upper-cased."""
    collapsed = F.regexp_replace(col_of(c), _WHITESPACE_CLASS + "+", " ")
    return F.upper(F.trim(collapsed))


def skill_tokens(
    c: str | Column,
    delimiters: str = rules.SKILL_DELIMITERS,
    min_length: int = rules.SKILL_MIN_LENGTH,
    max_length: int = rules.SKILL_MAX_LENGTH,
) -> Column:
    """Array of skill mentions in a preferred-skills text, repeats kept.

    The text is lower-cased and split at every delimiter character; each piece
    loses leading and trailing U+0020 spaces (a tab stays part of it) and is a
    mention when its length is within ``[min_length, max_length]``. NULL text
    gives an empty array.
    """
    pattern = "[" + "".join(_regex_escape(ch) for ch in delimiters) + "]"
    pieces = F.split(F.lower(col_of(c)), pattern)
    trimmed = F.transform(pieces, lambda p: F.trim(p))
    kept = F.filter(
        trimmed, lambda p: (F.length(p) >= min_length) & (F.length(p) <= max_length)
    )
    return F.coalesce(kept, F.array().cast("array<string>"))


def text_key(c: str | Column) -> Column:
    """A short key that stands for a text: up to 32 characters as they are, longer texts as SHA-256.

    The first letter tells the two apart, so different texts have different keys
    (barring a collision of digests). NULL stays NULL.
    """
    text = col_of(c)
    return F.when(F.length(text) <= 32, F.concat(F.lit("v"), text)).otherwise(F.concat(F.lit("h"), F.sha2(text, 256)))


def terms(c: str | Column) -> Column:
    """Array of terms: maximal runs of Unicode letters in the lower-cased text.

    Digits, punctuation and apostrophes separate terms. NULL text gives an empty array.
    """
    found = F.regexp_extract_all(F.lower(col_of(c)), F.lit(TERM_PATTERN), 0)
    return F.coalesce(found, F.array().cast("array<string>"))


def explode_array(df: DataFrame, arr: Column, name: str, keep: list | None = None) -> DataFrame:
    """One row per element of ``arr`` (rows with an empty or NULL array give none).

    ``explode_outer`` plus a NULL filter is used instead of ``explode``: for a
    plain ``explode`` the optimizer adds a ``size(arr) > 0`` filter below the
    generator that evaluates the whole array expression a second time (with
    every nested lambda inlined), which for tokenized long text costs more than
    the explode itself. Elements are never NULL for the arrays built here.
    """
    cols = [col_of(c) if isinstance(c, str) else c for c in (keep or [])]
    return df.select(*cols, F.explode_outer(arr).alias(name)).where(F.col(name).isNotNull())


def with_counted_distinct(df: DataFrame, arr: Column, name: str) -> DataFrame:
    """Add column ``name``: an array of ``struct(value, n)`` holding each distinct element
    of ``arr`` and its occurrences.

    The array is sorted once into its own projection (so the sort and the
    tokenizer feeding it run once per row, not once per element access), then
    runs of equal neighbours are measured: linear after the sort. Indexing uses
    ``get`` (0-based, NULL outside the array), which is safe with ANSI mode on.
    """
    srt = F.col("__sorted")
    n = F.size(srt)
    starts = F.filter(
        F.sequence(F.lit(0), n - 1), lambda i: (i == 0) | (F.get(srt, i) != F.get(srt, i - 1))
    )
    runs = F.transform(
        F.col("__starts"),
        lambda s, k: F.struct(
            F.get(srt, s).alias("value"),
            (F.coalesce(F.get(F.col("__starts"), k + 1), n) - s).alias("n"),
        ),
    )
    empty = F.array().cast("array<struct<value:string,n:int>>")
    return (
        df.withColumn("__sorted", F.array_sort(arr))
        .withColumn("__starts", F.when(n > 0, starts))
        .withColumn(name, F.when(n > 0, runs).otherwise(empty))
        .drop("__sorted", "__starts")
    )


def _regex_escape(ch: str) -> str:
    if ch == "\n":
        return "\\n"
    if ch == "\r":
        return "\\r"
    if ch == "\t":
        return "\\t"
    if ch in "\\^]-[":
        return "\\" + ch
    return ch
