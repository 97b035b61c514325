"""Format and checksum validation of Bitcoin addresses: Base58Check, BIP 173 and BIP 350.

The rules are native Spark expressions. Base58 decoding and the Bech32 checksum are pandas UDFs
vectorized with NumPy, because Spark would evaluate their per-digit loops in interpreted mode.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType

from audiencemill.functions.text import as_column, fully_matches

# Pickle the UDFs by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BASE58_ALPHABET = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32_ALPHABET = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
# The BIP 173 checksum generator, and the polymod values required by BIP 173 and BIP 350.
BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)
BECH32_CHECKSUM_CONST = 1
BECH32M_CHECKSUM_CONST = 0x2BC830A3
# Polymod state after processing the mainnet prefix "bc".
_MAINNET_PREFIX_POLYMOD = 0x2318043

_BASE58_PATTERN = f"[13][{BASE58_ALPHABET}]{{24,33}}"
_BECH32_PATTERN = (
    f"bc1[{BECH32_ALPHABET}]{{11,71}}|BC1[{BECH32_ALPHABET.upper()}]{{11,71}}"
)
_DECODED_BYTES = 25


def classify_address(address: Column | str) -> Column:
    """Classify an address as ``p2pkh``, ``p2sh``, ``segwit`` or ``invalid``.

    Matching is case-sensitive and the input is not trimmed.
    """
    address = as_column(address)
    return F.coalesce(
        _classify_base58(address), _classify_segwit(address), F.lit("invalid")
    )


def _classify_base58(address: Column) -> Column:
    has_valid_format = fully_matches(address, _BASE58_PATTERN)
    decoded = _decode_base58(F.when(has_valid_format, address).otherwise(""))
    digest = F.unhex(F.sha2(F.unhex(F.sha2(decoded.substr(1, 21), 256)), 256))
    # Each leading 1 encodes a zero byte, so the counts must match for a valid decoded length.
    has_valid_length = _count_leading(address, "1") == F.floor(
        _count_leading(F.hex(decoded), "0") / 2
    )
    is_valid = (
        has_valid_format
        & has_valid_length
        & (digest.substr(1, 4) == decoded.substr(22, 4))
    )
    version = F.hex(decoded.substr(1, 1))
    return F.when(
        is_valid, F.when(version == "00", "p2pkh").when(version == "05", "p2sh")
    )


def _classify_segwit(address: Column) -> Column:
    def digit_at(position: int) -> Column:
        return F.instr(F.lit(BECH32_ALPHABET), F.lower(address.substr(position, 1))) - 1

    has_valid_format = fully_matches(address, _BECH32_PATTERN)
    polymod = _bech32_polymod(
        F.when(has_valid_format, F.substr(address, F.lit(4))).otherwise("")
    )
    # Layout after the prefix: witness version (1 digit), witness program, checksum (6 digits).
    version = digit_at(4)
    program_bits = (F.length(address) - 10) * 5
    padding_bits = program_bits % 8
    has_valid_padding = (padding_bits < 5) & (
        digit_at(-7) % F.pow(F.lit(2), padding_bits) == 0
    )
    is_valid = F.when(
        version == 0,
        (program_bits - padding_bits).isin(160, 256)
        & (polymod == BECH32_CHECKSUM_CONST),
    ).otherwise((version <= 16) & (polymod == BECH32M_CHECKSUM_CONST))
    return F.when(has_valid_format & has_valid_padding & is_valid, "segwit")


def _count_leading(text: Column, char: str) -> Column:
    return F.length(text) - F.length(F.ltrim(text, F.lit(char)))


def _to_digit_matrix(texts: pd.Series, *alphabets: str) -> np.ndarray:
    """Return digit values with one row per position and one column per string, padded with -1."""
    digit_lookup = np.full(256, -1)
    for alphabet in alphabets:
        digit_lookup[list(alphabet.encode())] = range(len(alphabet))
    byte_strings = texts.to_numpy(dtype="S")
    return digit_lookup[
        byte_strings.view(np.uint8).reshape(len(byte_strings), byte_strings.itemsize).T
    ]


@F.pandas_udf(BinaryType())
def _decode_base58(texts: pd.Series) -> pd.Series:
    """Decode Base58 strings of up to 34 digits into 25-byte big-endian values."""
    words = np.zeros((7, len(texts)), np.int64)
    for digits in _to_digit_matrix(texts, BASE58_ALPHABET):
        factor = np.where(digits < 0, 1, 58)
        carry = np.maximum(digits, 0)
        for word in words[::-1]:
            product = word * factor + carry
            word[:], carry = product & 0xFFFFFFFF, product >> 32
    big_endian = np.ascontiguousarray(words.T, ">u4").view(np.uint8)[
        :, -_DECODED_BYTES:
    ]
    return pd.Series(
        np.ascontiguousarray(big_endian).view(f"V{_DECODED_BYTES}").ravel().tolist()
    )


@F.pandas_udf(LongType())
def _bech32_polymod(texts: pd.Series) -> pd.Series:
    """Compute the Bech32 checksum polymod from the data part that follows the mainnet prefix."""
    feedback = np.zeros(32, np.int64)
    for bit, term in enumerate(BECH32_GENERATOR):
        feedback[np.arange(32) >> bit & 1 == 1] ^= term
    state = np.full(len(texts), _MAINNET_PREFIX_POLYMOD)
    for digits in _to_digit_matrix(texts, BECH32_ALPHABET, BECH32_ALPHABET.upper()):
        next_state = (state & 0x1FFFFFF) << 5 ^ digits ^ feedback[state >> 25]
        state = np.where(digits < 0, state, next_state)
    return pd.Series(state)
