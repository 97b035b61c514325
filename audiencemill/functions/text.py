"""Normalization, validation and hashing of names and email addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders that people and systems enter when they have no real value.
PLACEHOLDER_MAILBOX = "none@unknown.example"
PLACEHOLDER_WALLET = "n/a"


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def fully_matches(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches. Avoids ``$``, which allows a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(as_column(text), F.lit(""))


def normalize_lookup_key(text: Column | str) -> Column:
    """Trim and lowercase a name for comparison."""
    return F.lower(F.trim(text))


def normalize_email(email: Column | str) -> Column:
    """Trim and lowercase an email address, returning null if it is blank."""
    return F.lower(null_if_empty(F.trim(email)))


def is_well_formed_email(email: Column | str) -> Column:
    """Check for exactly one ``@``, a non-empty local part, a dot in the domain and no spaces."""
    return fully_matches(email, r"[^@ ]++@[^@ ][^@ .]*+\.[^@ ]++")


def email_domain(email: Column | str) -> Column:
    return F.substring_index(email, "@", -1)


def email_local_part(email: Column | str) -> Column:
    return F.substring_index(email, "@", 1)


def hash_with_secret(value: Column | str, secret: str) -> Column:
    """Return the SHA-256 hex digest of ``secret:value``, or null if the value is null."""
    return F.sha2(F.concat(F.lit(f"{secret}:"), as_column(value).cast("string")), 256)
