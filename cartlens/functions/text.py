"""String expressions: marker flags, token-list overlap and label clean-up."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_flag(c: Column | str, needle: str) -> Column:
    """1 when the string contains ``needle`` anywhere (literal and
    case-sensitive), 0 when it does not, NULL for NULL."""
    return _col(c).contains(F.lit(needle)).cast("int")


def split_tokens(c: Column | str, sep: str = ",") -> Column:
    """Tokens of a delimited string, empty tokens kept ('' is one empty token,
    '3,' is '3' and '').  ``sep`` is a literal, not a pattern."""
    return F.split(_col(c), F.lit("\\Q" + sep + "\\E"), -1)


def token_overlap(left: Column | str, right: Column | str, sep: str = ",") -> Column:
    """How many token positions of ``right`` hold a token that occurs in
    ``left``.  Repeated right tokens count each time, so the measure is not
    symmetric; tokens are not trimmed; NULL when either side is NULL."""
    left_tokens = split_tokens(left, sep)
    right_tokens = split_tokens(right, sep)
    matched = F.filter(right_tokens, lambda token: F.array_contains(left_tokens, token))
    return F.when(_col(left).isNull() | _col(right).isNull(), F.lit(None)).otherwise(
        F.size(matched).cast("long")
    )


def normalized_token(c: Column | str) -> Column:
    """Leading and trailing spaces removed and ASCII letters lower-cased;
    NULL stays NULL.  Other characters are left as they are."""
    return F.translate(F.trim(_col(c)), _UPPER, _LOWER)
