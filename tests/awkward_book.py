"""Generate a small random edge-case dataset that still meets the stored tables' constraints.

All data, including the malformed text, is synthetic. Messages are skewed so that one policy has a
third of them, timestamps include midnights and ties, and values fall on both sides of each limit.
"""

import math
import random
from datetime import date, datetime, timedelta, timezone
from itertools import product

from qxbook.schemas import CLAIMS, GENDERS, LIFE_TABLE, POLICIES, RISK_CLASSES, STATUSES
from tests.support import (
    make_application,
    make_status_change,
    make_claim,
    make_feed_row,
    notice,
    policy,
    make_rate,
)

EDGE_CASE_NAMES = [
    *[
        "Ana Lëe",
        " ana  LËE ",
        "Ana Lee",
        "Ana Le",
        "Anna Lee",
        "Aan Lee",
        "Ana\tLee",
        "a",
        "b",
    ],
    *[
        "",
        "  ",
        'O\'Neil, "Jo"',
        "back\\slash\\",
        "two\nlines",
        "cr\r\nlf\r",
        "NULL",
        "\\N",
        "''",
    ],
    *["# hash", "x'); --", "😀" * 100, "😀" * 99 + "é", "n" * 101, "long " * 240, '""'],
    *[
        "\ufeffbyte order mark",
        "\u00a0no-break space",
        "line\u2028separator\x85",
        "\x01\x1a",
    ],
]
EDGE_CASE_IDS = [
    "POL-007",
    "pol-1001",
    " POL-1002",
    "POL-" + "9" * 19,
    "POL-9999\n",
    "P'1",
    "x" * 51,
    "",
]
EDGE_CASE_SUMS = [
    0.004,
    0.005,
    1234.565,
    25_000.0,
    200_000.0,
    200_000.0,
    1e7,
    9_999_999_999.99,
    1e10,
]
EDGE_CASE_PREMIUMS = [0.001, 55.075, 120.0, 120.01, 480.0, 2500.5, 99_999_999.995]
EDGE_CASE_STRINGS = [
    None,
    "",
    " 7",
    "7\n",
    "+7",
    "-0",
    "0",
    "2",
    "17",
    "81",
    "007",
    "1e5",
    "NaN",
    "TRUE",
]
EDGE_CASE_STRINGS += [
    "٤٢",
    "1.",
    ".5",
    "1.234",
    "-1",
    "9" * 10,
    "9" * 11,
    "male",
    "1.0",
    "x" * 101,
]
EDGE_CASE_STRINGS += [
    "2025",
    "2025-02-29",
    "2024-02-29",
    "0000-01-01",
    "0001-01-01",
    "1582-10-10",
]


def generate_edge_case_book(seed, size=300):
    """Return rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice
    policy_ids = [f"POL-{990 + n}" for n in range(size)] + EDGE_CASE_IDS

    def random_policy_id():
        return choice(
            [
                policy_ids[0],
                choice(policy_ids),
                choice([*policy_ids, None, "POL-0", "pol-995"]),
            ]
        )

    def random_date():
        year_boundary_offsets = [30, 31, 396, 1126, 1127]
        return date(2022, 12, 1) + timedelta(
            choice(year_boundary_offsets + rng.sample(range(1160), 9))
        )

    def random_timestamp():
        midnight = datetime.combine(random_date(), datetime.min.time(), timezone.utc)
        return midnight + timedelta(
            microseconds=choice([0, 0, -1, 1, rng.randrange(86_400_000_000)])
        )

    def random_policy(
        policy_id,
        sums=EDGE_CASE_SUMS,
        premiums=EDGE_CASE_PREMIUMS,
        names=EDGE_CASE_NAMES,
    ):
        return policy(
            policy_id,
            holder_name=choice(names),
            holder_age=choice(
                [18, 19, 20, 34, 35, 41, 41, 41, 41, 49, 50, 55, 56, 64, 65, 79, 80]
            ),
            holder_gender=choice(GENDERS),
            is_smoker=rng.random() < 0.3,
            sum_assured=choice(sums),
            annual_premium=choice(premiums),
            risk_class=choice(RISK_CLASSES),
            status=choice([*STATUSES, "Active", "Active", None]),
        )

    def random_claim(claim_number, policy_id, amounts=EDGE_CASE_SUMS):
        delay = choice([0, 0, 1, 30, 400, 2**31 - 1, *rng.sample(range(90), 9)])
        fields = {
            "claim_amount": choice(amounts),
            "accident_date": random_date(),
            "report_delay_days": delay,
        }
        return make_claim(f"CLM-{claim_number}", policy_id or "POL-0", **fields)

    def random_rate(age, gender, is_smoker):
        qx = choice([0.0, 1.0, 0.5, 0.0000125, *[rng.random() / 20] * 40])
        return make_rate(
            age, qx, gender, is_smoker, ex=choice([0.0, 0.25, 33.35, 60.0])
        )

    def random_feed_policy(policy_id):
        return random_policy(
            policy_id,
            [25_000.0, 0.01, 9_999_999_999.99],
            [480.0, 0.5],
            EDGE_CASE_NAMES[:21],
        )

    def maybe_corrupt(row, values=EDGE_CASE_STRINGS, probability=0.15):
        if rng.random() >= probability:
            return row
        fields = [name for name in list(row)[1:] if name not in ("batch_id", "sent_at")]
        return {
            **row,
            **{name: choice(values) for name in rng.sample(fields, choice([1, 2]))},
        }

    def add_duplicates(rows):
        rows = [
            *rows,
            *rng.choices(rows, k=len(rows) // 5),
            *[rows[0]] * (len(rows) // 2),
        ]
        return rng.sample(rows, len(rows))

    def build_insert_sql(table, row):
        row = maybe_corrupt(make_feed_row(0, row))
        fields = [
            field for field in table.fields if not field.default or rng.random() < 0.8
        ]
        values = []
        for field in fields:
            text = row[field.name]
            is_quoted = field.dtype in ("string", "date")
            if text is not None and is_quoted != (rng.random() < 0.01):
                text = "'" + text.replace("'", "''") + "'"
            values.append("NULL" if text is None else text)
        columns = ", ".join(field.name for field in fields)
        return f"INSERT INTO {table.name} ({columns}) VALUES ({', '.join(values)});"

    def random_dump_line():
        policy_id = choice([*policy_ids[: size // 4], "P'1"])
        escaped_id = policy_id.replace("'", "''")
        line = choice(
            [
                build_insert_sql(POLICIES, random_feed_policy(policy_id)),
                build_insert_sql(
                    CLAIMS,
                    random_claim(rng.randrange(size // 2), policy_id, [10.0, 0.25]),
                ),
                build_insert_sql(
                    LIFE_TABLE, random_rate(rng.randrange(30), "Male", False)
                ),
                f"UPDATE policies SET status = 'Claimed' WHERE policy_id = '{escaped_id}';",
            ]
        )
        unescaped = line.replace("''", "'")
        malformed_lines = [
            None,
            "",
            f"-- {line}",
            line[:-9],
            f"{line}\n",
            f" {line}",
            unescaped,
        ]
        return line if rng.random() < 0.85 else choice(malformed_lines)

    policies = [random_policy(policy_id) for policy_id in policy_ids]
    rate_keys = list(product(range(16, 104), GENDERS, (False, True)))
    missing_rate_keys = {(65, "Male", False), *rng.sample(rate_keys, 9)}
    feed_policies = [
        (
            choice(policies)
            if rng.random() < 0.1
            else random_feed_policy(f"NEW-{rng.randrange(size // 2)}")
        )
        for _ in range(2 * size)
    ]
    feed_policies = [
        row if rng.random() < 0.7 else {**row, "status": ""} for row in feed_policies
    ]
    applicants = [
        make_application(
            3 * n,
            holder_name=choice(EDGE_CASE_NAMES),
            holder_age=choice([17, 18, 34, 35, 55, 56, 61, 80, 81]),
            holder_gender=choice([*GENDERS * 5, "male"]),
            is_smoker=choice([0, 0, 0, 0, 1, 1, 1, 2, -1]),
            sum_assured=choice([*EDGE_CASE_SUMS * 3, 0.0, -5.0, math.nan, math.inf]),
            submitted_at=random_timestamp(),
        )
        for n in range(size)
    ]
    notices = [
        notice(
            n,
            random_policy_id(),
            accident_date=random_date(),
            report_delay_days=choice([-1, 0, 9]),
            notified_at=random_timestamp(),
        )
        for n in range(size)
    ]
    changes = [
        {
            **make_status_change(
                n, random_policy_id(), choice([*STATUSES * 4, "active", ""])
            ),
            "changed_at": random_timestamp(),
        }
        for n in range(4 * size)
    ]
    removals = [
        {
            "request_id": n,
            "policy_id": random_policy_id(),
            "requested_at": random_timestamp(),
        }
        for n in range(size // 4)
    ]
    messages = {
        "applicants": applicants,
        "death_notices": notices,
        "status_changes": changes,
        "policy_removals": removals,
    }
    feed_claims = [
        random_claim(
            rng.randrange(1100, 1300),
            choice([random_policy_id(), f"NEW-{n}"]),
            [10.0, 0.25],
        )
        for n in range(size)
    ]
    feeds = {
        "policy_feed": [
            make_feed_row(n, row, rng.randrange(size), random_timestamp())
            for n, row in enumerate(feed_policies)
        ],
        "claim_feed": [
            make_feed_row(n, row, sent_at=random_timestamp())
            for n, row in enumerate(feed_claims)
        ],
        "rate_feed": [
            make_feed_row(
                n,
                random_rate(*choice(rate_keys)),
                is_smoker=choice(["0", "1", "true", "false"]),
            )
            for n in range(size)
        ],
    }
    return {
        "mortality_life_table": [
            random_rate(*key) for key in rate_keys if key not in missing_rate_keys
        ],
        "policies": policies,
        "claims": [
            random_claim(950 + n, random_policy_id()) for n in range(2 * size // 3)
        ],
        **{
            name: add_duplicates([maybe_corrupt(row, [None]) for row in rows])
            for name, rows in messages.items()
        },
        **{
            name: add_duplicates([maybe_corrupt(row) for row in rows])
            for name, rows in feeds.items()
        },
        "dump_lines": [
            {"line_no": n, "line_text": random_dump_line()}
            for n in rng.sample(range(9 * size), 2 * size)
        ],
    }
