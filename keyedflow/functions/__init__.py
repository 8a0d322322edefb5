"""Column expressions shared by batch and streaming jobs. All run inside the JVM."""

from keyedflow.functions.deposits import decode_deposit_json, deposit_json, deposit_value_from_json
from keyedflow.functions.text import line_words
from keyedflow.functions.votes import ALLOWED_COLORS, is_valid_vote, vote_color, vote_user

__all__ = [
    "ALLOWED_COLORS",
    "decode_deposit_json",
    "deposit_json",
    "deposit_value_from_json",
    "is_valid_vote",
    "line_words",
    "vote_color",
    "vote_user",
]
