"""Query tests on small synthetic inputs with hand-computed results, covering nulls, ties and boundary values."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from math import log, sqrt

import pytest

from basketlens.operators.splits import split_ratings, split_summary
from basketlens.queries.listing import QUERIES
from basketlens.runtime import create_small_table
from tests.helpers import assert_rows
from tests.shop import NOON, as_deliveries, as_purchases, make_line, write_tables

MONDAY_NIGHT = datetime(2024, 1, 1, 5, 59, 59)
SUNDAY_DAWN = datetime(2023, 12, 31, 6)
SQRT_HALF = sqrt(0.5)

# Every vocabulary term occurs in two of the six products, so IDF weights are equal; no bigram occurs twice.
PRODUCT_DESCRIPTIONS = {
    "A": "oak",
    "B": "oak",
    "C": "mug",
    "D": "mug",
    "E": None,
    "F": "x",
}
LINES_WITH_DESCRIPTIONS = [
    *(
        make_line(1, product, description=PRODUCT_DESCRIPTIONS[product])
        for product in "ABCE"
    ),
    make_line(2, "D", description="mug", unit_price=0.0),
    make_line(None, "F", description="x"),
]


def make_requests(*pairs):
    rows = (
        {"customer_id": customer, "product_id": product} for customer, product in pairs
    )
    return [
        {"request_id": n, "requested_at": NOON, **row} for n, row in enumerate(rows)
    ]


def make_listings(*listings):
    rows = (
        {"product_id": product, "description": description}
        for product, description in listings
    )
    return [{"listing_id": n, "merchant_id": 1, **row} for n, row in enumerate(rows)]


def make_return_line(quantity, **delay):
    return make_line(1, "A", -quantity, invoice_date=NOON + timedelta(**delay))


# Query name -> (input purchase lines, expected rows, optional extra input tables).
CASES = {
    "id_index": (
        [
            make_line(9, "z", -1),
            make_line(10, "2"),
            make_line(None, "a"),
            make_line(9, "10"),
            make_line(3, "2", unit_price=None),
            make_line(9, None),
        ],
        [("customer", "9", 0, 1), ("customer", "10", 1, 0)]
        + [("product", "10", 0, 2), ("product", "2", 1, 0), ("product", "a", 2, 1)],
    ),
    "customer_activity": (
        [
            make_line(5, "A"),
            make_line(5, "A"),
            make_line(5, "a"),
            make_line(2, None),
            make_line(2, "A", unit_price=-1.0),
            make_line(7, "A", 0),
        ],
        [(2, 2, 0, 1), (5, 2, 2, 2)],
    ),
    "customer_quantity_frequency": (
        [
            make_line(1, "A", 6),
            make_line(1, "A", 6),
            make_line(2, None, 0),
            make_line(1, "B", -6),
            make_line(1, "B", None),
            make_line(None, "B"),
        ],
        [(1, -6, 1, 1), (2, 0, 1, 2), (1, 6, 2, 3)],
    ),
    "product_popularity": (
        [
            make_line(1, "b"),
            make_line(1, "b", invoice_no="I2"),
            make_line(1, "B"),
            make_line(1, "B", invoice_no=None),
        ]
        + [
            make_line(None, "C"),
            make_line(None, "C", invoice_no="I2"),
            make_line(1, None),
            make_line(2, "b", -1),
        ],
        [("B", 2, 1, 1, 0, 1), ("b", 2, 2, 1, 1, 2), ("C", 2, 2, 0, 0, 3)],
    ),
    "reversed_purchases": (
        [
            make_line(1, "A", -2),
            make_line(1, "A", 2),
            make_line(1, "A", 2),
            make_line(1, "A", -2),
            make_line(1, "A", 3),
            make_line(1, "a", 2),
        ]
        + [
            make_line(None, "A", 1),
            make_line(None, "A", -1),
            make_line(1, "A", 0),
            make_line(1, "A", -(2**63)),
        ],
        [(4, 1, "A", 2, 2, 1), (7, 1, "A", 2, 2, 1)],
    ),
    "description_conflicts": (
        [make_line(1, "A", description=text) for text in ("MUG", "", "MUG")]
        + [make_line(1, "B", description=text) for text in (None, "x", "X")]
        + [
            make_line(1, "C", description=None),
            make_line(1, "C"),
            make_line(1, "C", -1, description="BROKEN"),
        ],
        [
            ("A", "MUG", 1, 1, True),
            ("A", "", 1, 4, False),
            ("B", "x", 1, 13, False),
            ("B", "X", 1, 16, False),
        ],
    ),
    "purchases_by_country": (
        [
            make_line(1, "A", 2),
            make_line(1, "A", 2),
            make_line(None, "A", 3, unit_price=-2.0),
            make_line(2, "A", -1),
        ]
        + [
            make_line(1, "A", country="fr", unit_price=float("inf")),
            make_line(1, "A", country=None),
        ],
        [("FR", 2, 1, 5, -4.0), ("fr", 1, 1, 1, 0.0), (None, 1, 1, 1, 1.0)],
    ),
    "purchases_by_hour": (
        [
            make_line(1, "A"),
            make_line(1, "A"),
            make_line(None, None),
            make_line(1, "A", invoice_date=MONDAY_NIGHT),
        ]
        + [
            make_line(1, "A", invoice_date=None),
            make_line(1, "A", -1, invoice_date=SUNDAY_DAWN),
        ],
        [(12, 2, 0.5), (5, 1, 0.25), (None, 1, 0.25)],
    ),
    "context_top_products": (
        [
            make_line(1, product, n, invoice_date=MONDAY_NIGHT)
            for product in "ABCDEa"
            for n in (1, 2)
        ]
        + [
            make_line(2, "a", invoice_date=MONDAY_NIGHT.replace(year=2018)),
            make_line(None, "E"),
            make_line(3, "E", country=None),
        ],
        [
            ("FR", *context, rank, product, 1 + (product == "a"))
            for context in (("day_period", 0), ("weekday", 1), ("month", 1))
            for rank, product in enumerate("aABCD", 1)
        ],
    ),
    "customer_time_preferences": (
        [
            make_line(1, "A", invoice_date=MONDAY_NIGHT),
            make_line(1, None, invoice_date=SUNDAY_DAWN),
        ]
        + [
            make_line(2, "A", invoice_date=SUNDAY_DAWN),
            make_line(2, "A", invoice_date=None),
            make_line(None, "A"),
        ],
        [
            (1, *time_bucket, 1, 0.5, 1.5)
            for time_bucket in (("day_period", 0), ("weekday", 1), ("month", 1))
        ]
        + [
            (1, *time_bucket, 1, 0.5, 0.75)
            for time_bucket in (("day_period", 1), ("weekday", 7), ("month", 12))
        ]
        + [
            (2, *time_bucket, 1, 1.0, 1.5)
            for time_bucket in (("day_period", 1), ("weekday", 7), ("month", 12))
        ],
    ),
    "cold_start_summary": (
        [
            make_line(customer, None, n + 1)
            for customer, n_lines in ((1, 2), (2, 4), (3, 5), (None, 9))
            for n in range(n_lines)
        ]
        * 2,
        [
            ("cold", 2, 3.0, sqrt(2), 2.0, 2.5, 3.0, 3.5, 4.0),
            ("warm", 1, 5.0, None, 5.0, 5.0, 5.0, 5.0, 5.0),
        ],
    ),
    "quantity_ratings": (
        [
            make_line(1, "A", 9, unit_price=None),
            make_line(1, "A"),
            make_line(1, "A"),
            make_line(1, "a"),
            make_line(None, "A"),
            make_line(2, "A", -3),
        ],
        [(1, "A", log(3), 2), (1, "a", 0.0, 1)],
    ),
    "pivot_ratings": (
        [
            make_line(1, "2", 3),
            make_line(1, "10"),
            make_line(None, "1"),
            make_line(2, "2", unit_price=0.0),
            make_line(3, "2", unit_price=-1.0),
        ],
        [(1, 3, [1, 2], [1.0, 2.0]), (2, 3, [], [])],
    ),
    "item_profiles": (
        LINES_WITH_DESCRIPTIONS,
        [("A", ["oak"], [1.0]), ("E", [], [])],
        {
            "score_requests": make_requests(
                (None, "A"), (1, "A"), (7, "E"), (1, "a"), (1, None)
            )
        },
    ),
    "tfidf_extra_stop_words": (
        [
            make_line(1, p, description=text)
            for p, text in zip("ABCD", ("oak RED mug", "Blue", "reddish", None))
        ],
        [
            *(("A", term, sqrt(1 / 3)) for term in ("oak", "mug", "oak mug")),
            ("C", "reddish", 1.0),
        ],
    ),
    "history_similarity": (
        LINES_WITH_DESCRIPTIONS,
        [(1, "B", 1, "A", 1.0), (1, "B", 2, "B", 1.0), (2, "C", 1, "D", 1.0)],
        {
            "score_requests": make_requests(
                (1, "B"), (1, "B"), (2, "C"), (2, "A"), (1, "E"), (9, "A"), (None, "A")
            )
        },
    ),
    "item_similarity": (
        [
            make_line(1, f"{n:02}", description="oak" if n < 12 else None)
            for n in range(24)
        ],
        [
            (f"{n:02}", rank, f"{neighbour:02}", 1.0)
            for n in range(12)
            for rank, neighbour in enumerate(
                [neighbour for neighbour in range(12) if neighbour != n][:10], 1
            )
        ],
    ),
    "user_neighbour_scores": (
        [
            make_line(1, "A"),
            make_line(2, "A"),
            make_line(2, "B"),
            make_line(3, "B", unit_price=0.0),
            make_line(4, "A", unit_price=-0.5),
        ],
        [(1, "B", SQRT_HALF, 2), (1, "A", SQRT_HALF + 1, 2), (3, "A", 0.0, 3)],
        {
            "score_requests": make_requests(
                (1, "B"), (1, "A"), (3, "A"), (9, "A"), (1, "Z"), (None, "A")
            )
        },
    ),
    "new_product_audience": (
        [*LINES_WITH_DESCRIPTIONS, make_line(3, "C", description="renamed")],
        [("N", 1, 2, 1.0), ("N", 2, 3, 1.0), ("N", 3, 1, 0.25)],
        {
            "merchant_listings": make_listings(
                ("N", "Unheard Mug"),
                ("N", "oak"),
                ("A", "mug"),
                ("M", None),
                (None, "oak"),
            )
        },
    ),
    "matrix_shape": (
        LINES_WITH_DESCRIPTIONS,
        [("ratings", 2, 6, 4, 1 / 3), ("tfidf", 6, 2, 4, 1 / 3)]
        + [("profiles", 2, 2, 3, 0.75), ("content", 2, 6, 6, 0.5)],
    ),
    "stream_reversed_purchases": (
        [],
        [(1, "A", 2, NOON, NOON), (1, "A", 2, NOON, NOON + timedelta(hours=720))],
        {
            "purchase_events": as_deliveries(
                [
                    make_return_line(2, hours=720),
                    make_line(1, "A", 2),
                    make_line(1, "A", 2),
                    make_return_line(2),
                    make_return_line(1),
                    None,
                ]
                + [
                    make_return_line(2, hours=720, seconds=1),
                    make_return_line(2, seconds=-1),
                ]
            )
        },
    ),
    "stream_cold_start_exits": (
        [*(make_line(1, p) for p in "ABCC"), *(make_line(2, p) for p in "ABCDE")],
        [
            (1, 3, 5, NOON + timedelta(minutes=1)),
            (3, 0, 12, NOON + timedelta(minutes=1)),
        ],
        {
            "purchase_events": as_deliveries(
                [
                    make_line(1, "A"),
                    make_line(1, "D"),
                    make_line(1, "D"),
                    make_line(1, "D", -1),
                    make_line(1, None),
                    make_line(1, "F"),
                    make_line(2, "F"),
                ]
                + [
                    make_line(customer, p)
                    for customer, products in (
                        (3, "ABCDE"),
                        (4, "ABCD"),
                        (None, "ABCDE"),
                    )
                    for p in products
                ]
            )
        },
    ),
    "best_seller_wide_view": (
        [
            make_line(1, "a"),
            make_line(1, "A", 3),
            make_line(2, "customer_id"),
            make_line(None, "unrated"),
        ],
        [
            (matrix, customer, ["A", "a", "customer_id"], values)
            for matrix in ("ratings", "svd")
            for customer, values in ((1, [2.0, 1.0, 0.0]), (2, [0.0, 0.0, 1.0]))
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run all cases concurrently, since small queries spend most of their time waiting."""

    def run_query(name, tmp_dir):
        lines, _, *extra_tables = CASES[name]
        data_dir = write_tables(
            tmp_dir, purchases=as_purchases(lines), **dict(*extra_tables)
        )
        return QUERIES[name](spark.newSession(), data_dir).collect()

    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(run_query, name, tmp_path_factory.mktemp(name))
            for name in CASES
        }


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(results, name):
    assert_rows(results[name].result(), CASES[name][1])


def test_ratings_and_summary_for_predefined_split(spark):
    lines = [
        (1, "A", 1.0, "train"),
        (1, "A", 2.0, "train"),
        (1, "A", 6.0, "test"),
        (1, "A", None, "test"),
    ]
    lines += [(2, "A", 4.0, "test"), (None, "A", 1.0, "test"), (3, None, 1.0, "train")]
    split_df = create_small_table(
        spark, lines, "customer_id long, product_id string, value double, split string"
    )
    assert_rows(
        split_ratings(split_df),
        [(1, "A", 3.0, 3, 2, 1, 1.5, 6.0), (2, "A", 4.0, 1, 0, 1, 0.0, 4.0)],
    )
    assert_rows(split_summary(split_df), [(3, 4, 2, 2, 1)])
