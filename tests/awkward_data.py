"""Small edge-case datasets for testing the jobs. All values are synthetic.

Values are sampled from short lists to produce repeated keys, tied timestamps and duplicate
rows. One hot id accounts for about a third of the rows.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import cycle

HOT_ID = 4_400_000_001
IDS = [None, -7, 0, 9, 10, 2**63 - 1, *range(5_000_000_000, 5_000_000_040)]
COUNTRIES = [
    *["Netherlands", "United Kingdom"] * 6,
    *[
        None,
        "",
        " ",
        "netherlands",
        "Netherlands ",
        "Netherlands\xa0",
        "UK",
        " uk ",
        "Holland",
    ],
    *[
        "France",
        "Frnce",
        "Korea, Republic of",
        "Côte d'Ivoire",
        "Cote d'Ivoire",
        "日本",
        "n/a",
    ],
    *[
        "a/b=c%20",
        "..",
        'say "hi"',
        "two\nlines",
        "__HIVE_DEFAULT_PARTITION__",
        "x" * 300,
    ],
]
EMAILS = [
    *[
        None,
        "",
        "  ",
        "none@unknown.example",
        " None@Unknown.example",
        "no-at-sign",
        "@x.example",
    ],
    *[
        "a@b@x.example",
        "a b@x.example",
        "a@nodot",
        "a@.x",
        "a@..x",
        "a@x.",
        "tab\t@x.example",
    ],
    *[
        "ÉVA@x.example",
        "éva@x.example ",
        "eva@x.example",
        "😀@x.example",
        "ｚ@x.example",
    ],
    *[
        "a@x.example\n",
        '"q,uoted"@x.example',
        "#hash@x.example",
        "back\\slash@x.example",
    ],
    *[
        f"{name}{n}@{host}.example"
        for name in ("ann", "Bo")
        for n in "12"
        for host in "tuvwxyz"
    ],
]
# The card numbers are the networks' published test numbers or random digits.
CARD_LIKE = [
    *["4111111111111111", "4111 1111-1111 1111", " 4222222222222", "4111111111111112"],
    *[
        "************1111",
        "000000000000",
        "0" * 19,
        "0" * 20,
        "4111111111111111\n",
        "４" * 16,
    ],
]
WALLETS = [None, "", "n/a", "N/A", "bc1qshared", "BC1QSHARED", *CARD_LIKE[:4]]
WALLETS += [f"wallet-{n}" for n in range(120)]
CARD_TYPES = [None, "", "aurel-debit", "AUREL-DEBIT", "merion", "merion ", *CARD_LIKE]
AMOUNTS = [
    None,
    *map(Decimal, ["0.00", "-12.50", "0.01", "999.99", "1000.00", "999999999999.99"]),
]
_BOUNDARY_DAYS = [
    datetime(2023, 12, 25),
    datetime(2024, 1, 1),
    datetime(2024, 6, 24),
    datetime(2024, 7, 1),
]
TIMESTAMPS = [
    day + timedelta(microseconds=offset)
    for day in _BOUNDARY_DAYS
    for offset in (-1, 0, 1)
]
# Local times that are nonexistent or ambiguous because of daylight saving time transitions.
TIMESTAMPS += [datetime(2024, 3, 31, 2, 30), datetime(2024, 10, 27, 2, 30)]

COUNTRY_ALIASES = [
    ("netherlands", "Netherlands"),
    ("holland", "Netherlands"),
    ("united kingdom", "United Kingdom"),
    ("uk", "United Kingdom"),
    ("france", "France"),
    ("franc", "Francia"),
    ("côte d'ivoire", "Côte d'Ivoire"),
    ("日本", "Japan"),
]
REQUESTED_COUNTRIES = [
    ["Netherlands", "United Kingdom"],
    ["United Kingdom", "Netherlands", "Netherlands", None],
    [],
    None,
    ["UK", "netherlands", ""],
    ["Atlantis"],
    ["France", "two\nlines", "Korea, Republic of"],
]

ID_TEXTS = [
    *[
        "",
        '""',
        "007",
        "7",
        "+7",
        "-7",
        '"7"',
        " 7",
        "7 ",
        "7.0",
        "n/a",
        "5.00200E+09",
        "٧",
    ],
    *["9223372036854775807", "9223372036854775808", "0" * 30 + "7", "id"],
    *[str(5_000_000_000 + n) for n in range(12)],
]
AMOUNT_TEXTS = [
    "",
    "1.005",
    "-1.005",
    "12",
    '"3.10"',
    "abc",
    '"1,000.00"',
    " 5",
    "1" + "0" * 12,
]
DATE_TEXTS = [
    "",
    "2024-02-29",
    "2023-02-29",
    "2024-1-5",
    "2024-01-05 10:00",
    '"2024-12-31"',
    "x",
]
BRANCH_HEADERS = [
    "id,email,country",
    "\N{BYTE ORDER MARK} ID , Email,COUNTRY",
    "country,score,email,active,id,joined",
    "id,email,country",
    "id;email;country",
    "id,email,country,email,,",
    '"id",email,country',
    "",
]
BRANCH_VALUES = {
    "score": ["1", "-2147483648", "", "007", "2147483648", "9" * 20, "1.5"],
    "active": ["true", "FALSE", "", '"True"', "yes"],
    "joined": ["2024-02-29", "", '"2023-01-01"', "2023-02-29"],
}


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice

    def random_id(hot_fraction: float = 1 / 3) -> int | None:
        return HOT_ID if rng.random() < hot_fraction else choice(IDS)

    def random_timestamp() -> datetime | None:
        return choice([None, *TIMESTAMPS])

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 5)
        rng.shuffle(rows)
        return rows

    names = [None, "", "Ann", " ann", "Ann", "Bo", "O'Bo, Jr", "Éva"]
    notes = [None, "", " x ", 'a "b", c\\', "1\n2\r\n3\r4", "\\", '"', "確認" * 9000]
    clients = [
        (
            random_id(0.15),
            *map(choice, (names, names, EMAILS, COUNTRIES)),
            random_timestamp(),
            choice(notes),
        )
        for _ in range(130)
    ]
    # Regardless of the seed, every country and email appears with an id that has financial records.
    funded_ids = range(100, 100 + len(EMAILS))
    clients += [
        (client_id, "Cy", "Do", email, country, random_timestamp(), None)
        for client_id, email, country in zip(
            funded_ids, EMAILS, cycle(reversed(COUNTRIES))
        )
    ]
    financials = [
        (
            random_id(),
            *map(choice, (WALLETS, CARD_TYPES, CARD_LIKE, AMOUNTS)),
            random_timestamp(),
        )
        for _ in range(260)
    ]
    financials += [
        (n, f"own-{n}", "merion", None, Decimal(n), None) for n in (77, *funded_ids)
    ]

    updates = []
    for change_id in rng.sample(range(1000), 110):
        operation = choice(["insert", "update", "update", "delete", "delete", "DELETE"])
        details = (
            (None, None)
            if operation == "delete"
            else (choice(EMAILS[:4]), choice(COUNTRIES[8:14]))
        )
        client_id = random_id() or 88
        updates.append(
            (
                change_id,
                client_id,
                operation,
                *details,
                choice(IDS),
                choice(TIMESTAMPS),
                choice(TIMESTAMPS),
            )
        )
    mails = [
        (
            n,
            choice([None, 1, 2, 99]),
            random_id(),
            choice(EMAILS),
            choice(TIMESTAMPS),
            choice([None, True, False]),
        )
        for n in range(160)
    ]
    reasons = [None, "erase", "ERASE", "bounce", "unsubscribe"]
    opt_outs = [
        (choice(EMAILS), choice(reasons), random_timestamp()) for _ in range(14)
    ]

    segments = ["AUTOMOBILE", "BUILDING", "building", "BUILDING ", None]
    return {
        "client_records": add_duplicates(clients),
        "financial_records": add_duplicates(financials),
        "client_updates": add_duplicates(updates),
        "campaign_mails": add_duplicates(mails),
        "opt_outs": add_duplicates([*opt_outs, (" ANN1@t.example", "erase", None)]),
        "extract_requests": [
            (n, countries, TIMESTAMPS[0])
            for n, countries in enumerate(REQUESTED_COUNTRIES)
        ],
        "country_aliases": COUNTRY_ALIASES,
        "client_csv_lines": _generate_client_lines(rng),
        "financial_csv_lines": _generate_financial_lines(rng),
        "branch_csv_lines": _generate_branch_lines(rng),
        "customer": [(n, choice(names), choice(segments)) for n in range(12)],
        "orders": [
            (n, choice([None, 1, 1, *range(15)]), choice([None, 1.5]))
            for n in range(40)
        ],
    }


def _random_csv_field(rng: random.Random, values: list[str | None]) -> str:
    value = rng.choice([v for v in values if v is None or "\n" not in v]) or ""
    if "," in value or '"' in value or rng.random() < 0.1:
        return '"' + value.replace('"', '""') + '"'
    return value


def _random_csv_line(rng: random.Random, fields: list[str]) -> str:
    corruption_sample = rng.random()
    if corruption_sample < 0.05:
        return rng.choice(["", "   ", ",,,"])
    if corruption_sample < 0.15:
        fields = rng.choice([fields[:-1], fields[:2], [*fields, "surplus"]])
    return ",".join(fields)


def _files(rng: random.Random, header: str, body: list[str]) -> list[tuple]:
    """Return line rows for unevenly sized files, with duplicates, a reordered copy and line gaps."""
    files = {
        "big.csv": body[20:],
        "a b+c%20=é.csv": body[:20],
        "resent.csv": body[:20],
        "_reordered.csv": body[:20][::-1],
        "007": [],
        "also empty.csv": [],
    }
    rows = []
    for name, lines in files.items():
        delivered_at, step = rng.choice(TIMESTAMPS[:2]), (
            3 if name == "resent.csv" else 1
        )
        numbered_lines = enumerate([header, *lines])
        rows += [(name, 1 + n * step, line, delivered_at) for n, line in numbered_lines]
    rng.shuffle(rows)
    return rows


def _generate_client_lines(rng: random.Random) -> list[tuple]:
    body = [
        _random_csv_line(
            rng,
            [
                rng.choice(ID_TEXTS),
                *[
                    _random_csv_field(rng, values)
                    for values in (["Ann"], ["Bo, Jr"], EMAILS, COUNTRIES)
                ],
                "2024-01-01",
                _random_csv_field(rng, [None, 'a "b", c\\', '""' * 8000]),
            ],
        )
        for _ in range(110)
    ]
    return _files(rng, "id,first_name,last_name,email,country,signed_up_on,notes", body)


def _generate_financial_lines(rng: random.Random) -> list[tuple]:
    body = [
        _random_csv_line(
            rng,
            [
                "7" if rng.random() < 1 / 3 else rng.choice(ID_TEXTS),
                *[
                    _random_csv_field(rng, values)
                    for values in (WALLETS, CARD_TYPES, CARD_LIKE)
                ],
                rng.choice(AMOUNT_TEXTS),
                rng.choice(DATE_TEXTS),
            ],
        )
        for _ in range(160)
    ]
    header = "id,btc_a,cc_t,cc_n,amount,added_on"
    return _files(rng, header, [*body, header])


def _generate_branch_lines(rng: random.Random) -> list[tuple]:
    malformed_lines = ['7,"open,x', '7,a"b,x', '7,"a"b,x', '7, "a",x', '"']
    rows = []
    for file_index, header in enumerate(BRANCH_HEADERS + [BRANCH_HEADERS[2]] * 6):
        column_names = [
            name.strip(' \N{BYTE ORDER MARK}"').lower() for name in header.split(",")
        ]
        values = {
            name: options[: 1 + file_index % 7]
            for name, options in BRANCH_VALUES.items()
        }
        values["id"] = ID_TEXTS
        lines = [header]
        for _ in range(120 if file_index == 0 else rng.choice([0, 8, 15])):
            fields = [
                (
                    rng.choice(values[name])
                    if name in values
                    else _random_csv_field(rng, EMAILS + COUNTRIES)
                )
                for name in column_names
            ]
            lines.append(
                rng.choice(malformed_lines)
                if rng.random() < 0.1
                else _random_csv_line(rng, fields)
            )
        delivered_at = rng.choice(TIMESTAMPS[:3])
        rows += [
            (f"branch-{file_index}.csv", n, line, delivered_at)
            for n, line in enumerate(lines, 1)
        ]
    return rows
