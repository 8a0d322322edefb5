"""Parsing ``user,colour`` vote text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyedflow.functions.text import lower_case, upper_case

# The colours a vote may name, upper-cased.
ALLOWED_COLORS = ("RED", "BLUE", "GREEN")


def vote_user(value: Column) -> Column:
    """Text before the first comma, lower-cased and not trimmed (an empty user is a user)."""
    return lower_case(F.split_part(value, F.lit(","), F.lit(1)))


def vote_color(value: Column) -> Column:
    """Text between the first and second comma (or to the end), upper-cased, not trimmed."""
    return upper_case(F.split_part(value, F.lit(","), F.lit(2)))


def is_valid_vote(value: Column, allowed=ALLOWED_COLORS) -> Column:
    """True for a non-null vote with a comma whose colour is in ``allowed``; never null."""
    ok = value.isNotNull() & value.contains(",") & vote_color(value).isin(*allowed)
    return F.coalesce(ok, F.lit(False))
