"""Brute-force reference implementations for jobs that cannot be expressed in SQL."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable

from audiencemill.functions.wallets import (
    BASE58_ALPHABET,
    BECH32_ALPHABET,
    BECH32_GENERATOR,
)


def normalize_email(email: str | None) -> str | None:
    return (email or "").strip(" ").lower() or None


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    connected_components, unvisited = [], set(nodes)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = set().union(*(neighbours[node] for node in frontier)) - component
        connected_components.append(component)
        unvisited -= component
    return connected_components


def is_one_edit_apart(a: str, b: str) -> bool:
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(longer) - len(shorter) > 1:
        return False
    return any(longer[:n] + longer[n + 1 :] == shorter for n in range(len(longer)))


def encode_base58_address(payload: bytes) -> str:
    raw = payload + _checksum(payload)
    number, digits = int.from_bytes(raw, "big"), ""
    while number:
        number, digit = divmod(number, 58)
        digits = BASE58_ALPHABET[digit] + digits
    return "1" * (len(raw) - len(raw.lstrip(b"\0"))) + digits


def encode_bech32_address(digits: list[int], checksum_constant: int) -> str:
    checksum = _polymod([*digits, 0, 0, 0, 0, 0, 0]) ^ checksum_constant
    digits = digits + [checksum >> shift & 31 for shift in range(25, -1, -5)]
    return "bc1" + "".join(BECH32_ALPHABET[digit] for digit in digits)


def classify_address(address: str) -> str:
    if address and all(char in BASE58_ALPHABET for char in address):
        number = sum(
            BASE58_ALPHABET.index(c) * 58**n for n, c in enumerate(reversed(address))
        )
        raw = bytes(len(address) - len(address.lstrip("1")))
        raw += number.to_bytes((number.bit_length() + 7) // 8, "big")
        if len(raw) == 25 and raw[21:] == _checksum(raw[:21]) and raw[0] in (0, 5):
            return "p2sh" if raw[0] else "p2pkh"
    return "segwit" if _is_segwit(address) else "invalid"


def _is_segwit(address: str) -> bool:
    if not address.isascii() or address not in (address.lower(), address.upper()):
        return False
    prefix, _, data = address.lower().rpartition("1")
    if (
        prefix != "bc"
        or len(data) < 7
        or any(char not in BECH32_ALPHABET for char in data)
    ):
        return False
    digits = [BECH32_ALPHABET.index(char) for char in data]
    bits = "".join(f"{digit:05b}" for digit in digits[1:-6])
    program_length = len(bits) // 8
    padding = bits[len(bits) // 8 * 8 :]
    if (
        len(padding) > 4
        or "1" in padding
        or not 2 <= program_length <= 40
        or digits[0] > 16
    ):
        return False
    if digits[0] == 0:
        return program_length in (20, 32) and _polymod(digits) == 1
    return _polymod(digits) == 0x2BC830A3


def _checksum(payload: bytes) -> bytes:
    return hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]


def _polymod(digits: list[int]) -> int:
    state = 1
    for digit in [
        *(ord(c) >> 5 for c in "bc"),
        0,
        *(ord(c) & 31 for c in "bc"),
        *digits,
    ]:
        top = state >> 25
        state = (state & 0x1FFFFFF) << 5 ^ digit
        for bit, term in enumerate(BECH32_GENERATOR):
            state ^= term if top >> bit & 1 else 0
    return state
