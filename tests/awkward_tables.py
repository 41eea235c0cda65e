"""Generate small random tables full of edge cases: nulls, ties, duplicates and orphaned keys.

All values are synthetic, including the deliberately malformed payloads.
"""

import random
from datetime import datetime, timedelta

from tests.support import add_rows

TEXTS = [
    None,
    "",
    " ",
    "NULL",
    "web",
    " Web",
    "WEB ",
    "\tweb",
    "É",
    "é",
    "e\u0301",
    "\uffff",
    "😀",
]
REMARKS = [
    *TEXTS,
    'say "hi"',
    "a,b",
    "back\\",
    "two\nlines",
    "cr\rlf\r\n",
    '""',
    "#",
    "x" * 5000,
]
PAYLOADS = [
    None,
    "",
    "null",
    "{}",
    '{"app":"1.0","n":1}',
    ' {"app" : 2, "n":"1", "N":null} ',
    '{"app":"old","app":"new \\"q\\" \\u00e9"}',
    '{"app":"old","app":null,"a.b":[{"x":1,"x":2}]}',
    '{"\\u0061pp":"3","deep":{"app":"no"},"ok":true}',
    '{"app":"cut',
    '{"app":"1"} trailing',
    '{"app":"1"}{"app":"2"}',
    "{'app':'1'}",
    '[{"app":"1"}]',
]
PRICES = [
    None,
    0.0,
    1.005,
    2.675,
    -0.125,
    19.99,
    19.99,
    1e16,
    9e15,
    float("nan"),
    float("inf"),
]
AMOUNTS = [None, "0", "-5.00", "0.01", "10.00", "10.00", "25.50", "9999999999.99"]
PLANS = [None, "free", "Free", "plus", "team"]
# Timestamps near week and month boundaries and the test session time zone's DST transitions.
ANCHORS = [
    "2023-12-31 23:30",
    "2024-01-14 23:30",
    "2024-02-29 23:00",
    "2024-03-10 01:30",
]
ANCHORS += [
    "2024-03-24 01:30",
    "2024-05-03 23:00",
    "2024-05-31 23:30",
    "2024-11-03 00:30",
]
DELAYS = [timedelta(0), timedelta(minutes=-5), timedelta(hours=1), timedelta(days=30)]
ONE_MICROSECOND = timedelta(microseconds=1)


def write_edge_case_tables(data_dir, seed: int) -> None:
    """Write every table with its rows shuffled and split across several files."""
    rng = random.Random(seed)
    for name, rows in {
        **_generate_service_rows(rng),
        **_generate_order_rows(rng),
    }.items():
        rng.shuffle(rows)
        for file_index in range(3):
            add_rows(data_dir, **{name: rows[file_index::3]})


def _generate_service_rows(rng: random.Random) -> dict[str, list[dict]]:
    choice = rng.choice
    account_ids = [-(2**63), -1, *range(37), 2**40, 2**63 - 1]

    def random_timestamp():
        offset = timedelta(minutes=30 * rng.randrange(6))
        return (
            datetime.fromisoformat(choice(ANCHORS))
            + offset
            + choice([0, 0, 1, -1]) * ONE_MICROSECOND
        )

    def random_account_id():
        return choice(
            [
                0,
                choice(account_ids),
                choice(account_ids),
                choice([None, 98, 99, *account_ids]),
            ]
        )

    def random_product_id():
        return choice([None, *range(10)])

    def make_event(event_id):
        occurred_at = random_timestamp()
        near_epoch = datetime(1970, 1, 1) + choice(
            [-ONE_MICROSECOND, timedelta(minutes=30)]
        )
        return {
            "event_id": event_id,
            "account_id": random_account_id(),
            "occurred_at": choice([occurred_at] * 10 + [None, near_epoch]),
            "received_at": occurred_at
            + choice(DELAYS)
            + choice([0, 0, 1, -1]) * ONE_MICROSECOND,
            "event_name": choice(
                [None, "", "View", "error", *["view", "checkout"] * 3]
            ),
            "platform": choice(TEXTS),
            "product_id": random_product_id(),
            "duration_ms": choice([None, -1, 5, 2**31 - 1]),
            "payload": choice(PAYLOADS),
        }

    def make_payment_revision(payment_id, revision):
        return {
            "payment_id": payment_id,
            "revision": revision,
            "account_id": random_account_id(),
            "product_id": random_product_id(),
            "amount": choice(AMOUNTS),
            "pay_method": choice(TEXTS),
            "pay_status": choice(
                ["pending", "failed", "refunded", "Paid", *["paid"] * 6]
            ),
            "created_at": random_timestamp(),
            "received_at": random_timestamp(),
            "remark": choice(REMARKS),
        }

    def make_account_attributes():
        return {
            "display_name": choice(TEXTS),
            "home_area": choice(TEXTS),
            "plan_code": choice(PLANS),
        }

    def make_account(account_id):
        return {
            "account_id": account_id,
            "created_at": choice([random_timestamp() for _ in range(9)] + [None]),
            "channel_id": choice([None, *range(5)]),
            "referrer_id": choice([None, account_id, 99, *rng.sample(account_ids, 9)]),
            **make_account_attributes(),
        }

    def make_account_update(update_id):
        return {
            "update_id": update_id,
            "account_id": choice([0, 0, 0, 98, *account_ids[::2]]),
            "change_kind": choice(["upsert", "upsert", "delete", "Delete"]),
            "changed_at": random_timestamp(),
            "received_at": random_timestamp(),
            **make_account_attributes(),
        }

    def add_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 5)

    payment_ids = [i * 2**20 for i in range(-50, 200)]
    return {
        "activity_log": add_duplicates(
            [make_event(event_id) for event_id in range(1500)]
        ),
        "payments": add_duplicates(
            [
                make_payment_revision(p, n)
                for p in payment_ids
                for n in rng.sample(range(1, 5), choice([1, 3]))
            ]
        ),
        "accounts": [make_account(account_id) for account_id in account_ids],
        "account_updates": add_duplicates(
            [make_account_update(update_id) for update_id in range(200)]
        ),
        "products": [
            {
                "product_id": product_id,
                "product_name": choice(REMARKS),
                "category": choice([None, "a", "A", "b"]),
                "list_price": choice(AMOUNTS),
            }
            for product_id in range(2, 12)
        ],
        "channels": [
            {"channel_id": channel_id, "channel_name": "c", "channel_kind": kind}
            for channel_id, kind in [
                (0, "advert"),
                (1, "advert"),
                (2, None),
                (3, "store"),
                (9, "x"),
            ]
        ],
    }


def _generate_order_rows(rng: random.Random) -> dict[str, list[dict]]:
    choice = rng.choice
    dates = [
        datetime(year, 1, 1) + n * ONE_MICROSECOND
        for year in (1996, 1998, 2001)
        for n in (-1, 0)
    ]
    return {
        "region": [{"r_regionkey": key, "r_name": f"region {key}"} for key in range(4)],
        "nation": [
            {
                "n_nationkey": key,
                "n_name": choice(["twin", None]),
                "n_regionkey": key % 3,
            }
            for key in range(6)
        ],
        "customer": [
            {
                "c_custkey": key,
                "c_name": choice(TEXTS),
                "c_nationkey": choice([None, 77, *range(6)]),
                "c_mktsegment": choice(TEXTS[:6]),
            }
            for key in range(50)
        ],
        "orders": [
            {
                "o_orderkey": key,
                "o_custkey": choice([None, 99, *range(45)]),
                "o_totalprice": choice(PRICES),
                "o_orderdate": choice([None, *dates]),
            }
            for key in range(200)
        ],
    }
