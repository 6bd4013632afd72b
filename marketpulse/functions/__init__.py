"""Column expressions shared by the operators: times, numbers, text and JSON."""

from marketpulse.functions.numbers import to_price, to_volume
from marketpulse.functions.text import (
    SENTENCE_SPLIT, TOKEN_PATTERN, WORD_PATTERN, sentence_pieces, tokens,
)
from marketpulse.functions.times import (
    NSE_ZONE, US_ZONE, local_day, local_to_utc, post_time,
)

__all__ = [
    "to_price", "to_volume", "SENTENCE_SPLIT", "TOKEN_PATTERN", "WORD_PATTERN",
    "sentence_pieces", "tokens", "NSE_ZONE", "US_ZONE", "local_day", "local_to_utc",
    "post_time",
]
