"""Detection and masking of payment card numbers in text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from audiencemill.functions.text import fully_matches


def parse_card_number(text: Column | str) -> Column:
    """Return the digits of a card number, or null if the text is not a valid card number.

    A valid card number has 13 to 19 digits, optionally separated by spaces and hyphens,
    and passes the Luhn check.
    """
    digits = F.translate(text, " -", "")
    has_valid_format = fully_matches(text, r"[ -]*+(?:[0-9][ -]*+){13,19}")
    return F.when(has_valid_format & F.call_function("luhn_check", digits), digits)


def mask_card_numbers(text: Column | str) -> Column:
    """Mask all but the last four digits of every sequence long enough to be a card number."""
    return F.regexp_replace(
        text, r"(?:[0-9][ -]*+){9,}((?:[0-9][ -]*+){3}[0-9])", "****$1"
    )
