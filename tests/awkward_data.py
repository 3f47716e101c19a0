"""Small edge-case test tables. All names, addresses and malformed text are synthetic."""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from tallywatch.schemas import CARD_FEATURES

NAN, INFINITY = float("nan"), float("inf")

# Midnights 1, 30 and 31 days apart, the retention cutoff, New York's spring DST gap,
# and the Unix epoch.
ANCHOR_TIMES = [
    datetime(2023, 12, 12),
    datetime(2024, 1, 11),
    datetime(2024, 1, 12),
    datetime(2024, 2, 10),
    datetime(2024, 3, 10, 2),
    datetime(1970, 1, 1),
]
OFFSET_SECONDS = [
    -600,
    -60,
    -59.5,
    -0.000001,
    0,
    0,
    0.9,
    10,
    59.999999,
    60.1,
    299,
    599.999,
    600,
    40_000,
]
AMOUNTS = [
    "0",
    "0.50",
    "-0.50",
    "-2000",
    "999.99",
    "1000",
    "1000.75",
    "1500",
    "9999.99",
    "10000",
]
AMOUNTS += [
    "10000.01",
    "250000000.00",
    "1234567890123456.77",
    "9999999999999999.99",
    None,
]
FEED_AMOUNTS = [
    1000.004,
    1000.006,
    1000.125,
    1.015,
    2500.5,
    -3.0,
    NAN,
    INFINITY,
    1e17,
    None,
]
VALUES = [
    "100",
    "90",
    "89.99999999",
    "100.00000001",
    "10000",
    "10000.00000001",
    "0",
    "-1",
    None,
]
COUNTRIES = [
    "Iran",
    "Iran",
    "iran",
    " Iran ",
    "İran",
    "South Sudan",
    "Libya",
    "Canada",
    "",
    None,
]
TYPES = ["wire", "wire", "Wire", "wire ", "card", "", None]
FLAGS = [True, False, False, None]
TEXTS = [
    "plain",
    "",
    " padded ",
    'a "quote", twice',
    "back\\slash\\",
    "two\nlines",
    "dos\r\nline",
]
TEXTS += [
    "bare\rreturn",
    "tab\there",
    "#\0",
    "<b>&'</b>",
    "100% {x} {{ y }}",
    "送金 🙂",
    '"',
    None,
]
DATES = [
    "2024-01-20",
    " 2024-01-20 10:00:00 ",
    "2024-01-21T23:59:59.999999",
    "2024-03-10 02:30:00",
]
DATES += [
    "2024-01-20 10:00:00.5",
    "",
    "  ",
    "2024-02-30",
    "31/01/2024",
    "2024-1-5",
    "2024-01-20T",
]
DATES += [
    "2024-01-20 24:00:00",
    "2024-01-20 10:00:60",
    "2024-01-20 10:00:00.1234567",
    "0000-01-01",
]
DATES += ["2024-01-20 10:00", "2024-01-20 10:00:00Z", "2024-01-20\n", "\t2024-01-20"]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every standard table, with fields in schema order."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp(nullable=True):
        if nullable and rng.random() < 0.08:
            return None
        return choice(ANCHOR_TIMES) + timedelta(seconds=choice(OFFSET_SECONDS))

    def random_decimal(values):
        return (text := choice(values)) and Decimal(text)

    def random_account_id():
        return choice([1, 1, 1, None, 2, rng.randrange(30)])

    def make_bank_row(transaction_id, transaction_date):
        payee_id = choice([None, 1, rng.randrange(40), rng.randrange(200)])
        details = choice(COUNTRIES), choice(TYPES), payee_id, choice(FLAGS)
        return (
            transaction_id,
            random_account_id(),
            random_decimal(AMOUNTS),
            transaction_date,
            *details,
        )

    def random_transaction_id():
        return choice([None, 5, rng.randrange(-20, 800), rng.randrange(560, 700)])

    def make_feed_row(line_id):
        amount = choice(FEED_AMOUNTS)
        details = choice(COUNTRIES), choice(TYPES), choice([None, 1]), choice(TEXTS)
        return (
            line_id,
            random_transaction_id(),
            random_account_id(),
            amount,
            choice([*DATES[:7] * 4, *DATES, None]),
            *details,
        )

    def make_crypto_line():
        numbers = ["1", "-0.12345678", "9" * 20, ""] * 6
        numbers += ["1e3", " 1", ".5", "1.123456789", "9" * 21]
        transaction_id = choice(
            ["", "transaction_id", "t1", "again", *[f"new{rng.randrange(40)}"] * 4]
        )
        fields = [
            transaction_id,
            choice(["a", "", " b"]),
            "c",
            choice(numbers),
            choice(numbers),
        ]
        fields += [choice(DATES[:7] * 6 + DATES), choice(["Testnet", ""])]
        return choice(
            [",".join(fields)] * 9 + ["", ";".join(fields), ",".join([*fields, "x"])]
        )

    def make_crypto_alert(alert_id):
        transaction_id = choice([None, "t1", f"t{rng.randrange(900)}"])
        tier = choice(["High Risk", "High Risk", "high risk", "Moderate Risk", None])
        return (
            alert_id,
            transaction_id,
            tier,
            random_timestamp(),
            random_decimal(["70", "-1", "100", None]),
        )

    def make_card_row(row_id):
        features = [
            choice([rng.gauss(0, 3)] * 80 + [None, NAN, -INFINITY])
            for _ in CARD_FEATURES
        ]
        return row_id, *features, choice([0] * 8 + [1, 1, 2, None])

    def make_payload():
        valid_json = json.dumps(
            {name: round(rng.gauss(0, 9), 3) for name in CARD_FEATURES}
        )
        extra_fields = [
            '"v1": "1"',
            '"v1": 7',
            '"v2": null',
            '"v3": true',
            '"v4": [1]',
            '"v5": 1e999',
        ]
        extra_fields += [
            '"v6": -2.5E-3',
            '"note": {"v1": "x", "v1": 2}',
            '"V1": "x"',
            '"v7": {"a": 1}',
        ]
        malformed = [
            None,
            "",
            "{}",
            "7",
            "null",
            valid_json[:-5],
            f"[{valid_json}]",
            valid_json + valid_json,
            valid_json + "}",
        ]
        malformed += [
            valid_json + "]",
            valid_json.replace('"', "'"),
            valid_json.replace("amount", "Amount"),
        ]
        return choice(
            [
                f"\n {valid_json} ",
                f"{valid_json[:-1]}, {choice(extra_fields)}}}",
                choice(malformed),
            ]
        )

    def make_outcome(row_id):
        score = choice(
            [0.5, 0.5, 0.0, 1.0, rng.randrange(20) / 20, rng.random(), NAN, None]
        )
        model = choice(["large", "large", "Large", None, "no fraud", "only fraud"])
        label = {"no fraud": 0, "only fraud": 1}.get(
            model, choice([0, 0, 0, 1, 1, 2, None])
        )
        return row_id, model, random_timestamp(), score, label

    def make_arrival(transaction_id):
        day = datetime(2024, 1, 1) + timedelta(
            days=choice([0, 4, 11, 12, 13, 36, 40, 50])
        )
        return transaction_id, choice([day, day, day - timedelta(seconds=1), None])

    def make_load_row(line_id):
        transaction_id = choice(
            [
                None,
                2_000 + line_id,
                2_000 + line_id,
                2_000 + line_id,
                rng.randrange(585, 640),
            ]
        )
        return (
            line_id,
            3 * rng.randrange(90),
            *make_bank_row(transaction_id, random_timestamp())[:-1],
        )

    live_rows = [make_bank_row(i, random_timestamp()) for i in range(-10, 590)]
    resent_rows = [
        (300 + row[0], *row[:2], 1500.0, None, *row[4:7], None)
        for row in live_rows[10:]
    ]
    resent_rows = [
        feed_row
        for feed_row, row in zip(resent_rows, live_rows[10:])
        if row[2:4] == (1500, None)
    ]
    edges = _links(rng)
    blockchains = ["Testnet", "testnet", None]
    requests = [
        (i, random_timestamp(nullable=False), make_payload()) for i in range(120)
    ]
    watchlist = [
        "ring3_0",
        "ring3_0",
        "chain9",
        "chain30",
        "pool1",
        "pool2",
        "HUB",
        "unseen",
        None,
    ]
    alert_types = ["Round Amount", "New Payee", "High Frequency"] * 4 + TEXTS
    return {
        "bank_transactions": live_rows,
        "bank_archive": [
            make_bank_row(rng.randrange(560, 680), random_timestamp(False))
            for _ in range(200)
        ]
        * 2,
        "bank_alerts": [
            (
                3 * i,
                random_transaction_id(),
                choice(alert_types),
                random_timestamp(),
                choice(TEXTS),
                choice([None, "ZZ01"]),
            )
            for i in range(300)
        ],
        "branch_feed": [make_feed_row(line_id) for line_id in range(300)] + resent_rows,
        "crypto_transactions": [
            (
                f"t{i}",
                *edge,
                random_decimal(VALUES),
                random_decimal(VALUES),
                random_timestamp(),
                choice(blockchains),
                choice(FLAGS),
            )
            for i, edge in enumerate(edges)
        ]
        + _make_laundering_transfers(),
        "crypto_alerts": [make_crypto_alert(i) for i in range(150)],
        "crypto_feed": [
            (line_id, f"file{line_id // 100}.csv", make_crypto_line())
            for line_id in range(300)
        ],
        "address_watchlist": [
            (address, "test list", random_timestamp()) for address in watchlist * 2
        ],
        "card_transactions": [make_card_row(i) for i in range(400)],
        "score_requests": requests + requests[::7],
        "score_outcomes": [make_outcome(i) for i in range(600)],
        "bank_arrivals": [make_arrival(i) for i in range(0, 620)],
        "bank_loads": [make_load_row(line_id) for line_id in range(360)],
    }


def _links(rng: random.Random) -> list[tuple]:
    """Generate edges for the address graph.

    Includes a hub, a chain, cycles above and below the cluster size limit, and a dense subgraph
    with edge-case address names.
    """
    address_pool = [f"pool{i}" for i in range(8)] + [
        "",
        " ",
        "a b",
        "é",
        "～",
        "🙂",
        None,
    ]
    edges = [("hub", f"customer{rng.randrange(40)}") for _ in range(150)]
    edges += [(f"customer{rng.randrange(40)}", "hub") for _ in range(60)]
    edges += [(f"customer{i}", f"customer{i + 1}") for i in range(8)]
    edges += [(f"chain{i}", f"chain{i + 1}") for i in range(40)] * 3
    edges += [
        (f"ring{size}_{i}", f"ring{size}_{(i + 1) % size}")
        for size in range(1, 8)
        for i in range(size)
    ]
    edges += [(rng.choice(address_pool), rng.choice(address_pool)) for _ in range(150)]
    edges += [("lonely", None), (None, "unfunded")]
    rng.shuffle(edges)
    return edges


def _make_laundering_transfers() -> list[tuple]:
    """Generate transfers that fan out to four mules, fan back in, then follow a layering chain."""
    hops = [("origin", f"mule{i}", 0) for i in range(4)]
    hops += [(f"mule{i}", "layer0", 1) for i in range(4)]
    hops += [(f"layer{i}", f"layer{i + 1}", 2 + i) for i in range(9)]
    return [
        (
            f"w{i}",
            *addresses,
            Decimal(100 - day),
            None,
            ANCHOR_TIMES[0] + timedelta(day),
            None,
            False,
        )
        for i, (*addresses, day) in enumerate(hops)
    ]
