"""Small input tables for tests. All customers, products and malformed files are synthetic."""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TIME = pa.timestamp("us")
_FIELDS = {
    "invoice_no": pa.string(),
    "customer_id": pa.int64(),
    "product_id": pa.string(),
    "description": pa.string(),
    "quantity": pa.int64(),
    "unit_price": pa.float64(),
    "invoice_date": _TIME,
    "country": pa.string(),
}
_IDS = {"customer_id": pa.int64(), "product_id": pa.string()}
SCHEMAS = {
    "purchases": {"line_no": pa.int64(), **_FIELDS},
    "event_exports": {
        "export_id": pa.int64(),
        "fetched_at": _TIME,
        "body": pa.string(),
    },
    "purchase_events": {
        "delivery_no": pa.int64(),
        "received_at": _TIME,
        "event": pa.string(),
        "properties": pa.struct({**_FIELDS, "invoice_date": pa.string()}),
    },
    "offer_outcomes": {
        "offer_id": pa.int64(),
        **_IDS,
        "shown_at": _TIME,
        "country": pa.string(),
        "bought": pa.int32(),
    },
    "score_requests": {"request_id": pa.int64(), **_IDS, "requested_at": _TIME},
    "merchant_listings": {
        "listing_id": pa.int64(),
        "merchant_id": pa.int64(),
        "product_id": pa.string(),
        "description": pa.string(),
        "listed_at": _TIME,
    },
    "stop_words": {"word": pa.string()},
}

NOON = datetime(2024, 3, 1, 12)
# A wall-clock time that does not exist in the time zone of the test session.
DST_GAP_TIME = datetime(2024, 3, 31, 2, 30)
STOP_WORDS = ["of", "the", "and", "a", "of", "don't", "with"]

_EDGE_CASE_PRODUCTS = {
    "10": "RED GIFT MUG",
    "2": "red   gift\tmug",
    "02": None,
    "a": "",
    "A": "THE OF AND",
    "": "CRÈME café PIÑATA ПОДАРОК 手作り m² 🎁",
    " padded ": "T-LIGHT HOLDER, SET_OF_2",
    'say "hi", twice': "BOX OF TEA " * 300 + "ENDING OAK",
    "two\nlines\r\n": 'MAKER\'S "CHOICE"\nOAK TRAY',
    "back\\slash": "TEA TEA POT",
    "\uff5e": "BLUE OAK MUG",
    "\U0001f381": "RED OAK MUG",
}


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    """Write rows to Parquet with the schema of the named input table."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(SCHEMAS[name])), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write a full set of input tables, leaving unspecified tables empty."""
    for name in SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def make_line(
    customer: int | None,
    product: str | None,
    quantity: int | None = 1,
    **overrides: object,
) -> dict:
    """Build a purchase line, using defaults for unspecified fields."""
    return {
        "invoice_no": "I1",
        "customer_id": customer,
        "product_id": product,
        "description": f"THING {product}",
        "quantity": quantity,
        "unit_price": 1.0,
        "invoice_date": NOON,
        "country": "FR",
        **overrides,
    }


def as_purchases(lines: list[dict]) -> list[dict]:
    """Assign non-consecutive line numbers to purchase lines in input order."""
    return [{"line_no": 3 * index + 1, **line} for index, line in enumerate(lines)]


def as_properties(line: dict) -> dict:
    """Convert a purchase line to event properties, with ``invoice_date`` as a string."""
    timestamp = line["invoice_date"]
    return {
        **line,
        "invoice_date": (
            timestamp.isoformat() if isinstance(timestamp, datetime) else timestamp
        ),
    }


def as_deliveries(lines: list[dict | None], first: int = 1) -> list[dict]:
    """Convert purchase lines to feed events; ``received_at`` defaults to one minute after purchase."""
    events = []
    for delivery_no, line in enumerate(lines, first):
        timestamp = line and line["invoice_date"]
        default_received_at = (
            timestamp if isinstance(timestamp, datetime) else NOON
        ) + timedelta(minutes=1)
        events.append(
            {
                "delivery_no": delivery_no,
                "received_at": (line or {}).get("received_at", default_received_at),
                "event": "Purchased Product" if delivery_no % 9 else None,
                "properties": line and as_properties(line),
            }
        )
    return events


def as_body(lines: list[dict]) -> str:
    """Serialise purchase lines as the JSON body of one export file."""
    return json.dumps(
        [
            {"event": "Purchased Product", "properties": as_properties(line)}
            for line in lines
        ]
    )


def as_exports(bodies: list[str | None], first: int = 1) -> list[dict]:
    """Convert export file bodies to ``event_exports`` rows."""
    return [
        {"export_id": n, "fetched_at": NOON, "body": body}
        for n, body in enumerate(bodies, first)
    ]


def _generate_descriptions(
    rng: random.Random, product_ids: list[str]
) -> dict[str, str]:
    words = (
        ["RED", "BLUE", "GREEN", "WHITE", ""],
        ["OAK", "BRASS", "LINEN", "OF THE", ""],
        ["GIFT", "GIFT", "GIFT", ""],
        ["MUG", "TRAY", "LAMP", "BOX", "TEA", "POT", "VASE"],
    )
    return {
        product: " ".join(rng.choice(choices) for choices in words)
        for product in product_ids
    }


def _generate_price(rng: random.Random) -> float:
    return (
        round(rng.uniform(0.2, 9), 2)
        if rng.random() < 0.9
        else rng.choice([0.0, -0.25, -1.0])
    )


def _generate_return(rng: random.Random, purchase: dict) -> dict:
    purchased_at = purchase["invoice_date"]
    returned_at = purchased_at and purchased_at + timedelta(
        hours=rng.choice([0, 5, 720, 721, -1])
    )
    return {
        **purchase,
        "invoice_no": "R1",
        "quantity": -(purchase["quantity"] or 1),
        "invoice_date": returned_at,
    }


def _generate_invoices(
    rng: random.Random, customers: list, products: dict, n_invoices: int, prefix: str
) -> list[dict]:
    """Generate invoice lines with duplicates, returns, renamed products, non-positive prices and nulls in any field."""
    lines, ids = [], list(products)
    for invoice in range(n_invoices):
        customer = customers[0] if invoice % 3 == 0 else rng.choice(customers)
        timestamp = (
            NOON + timedelta(hours=rng.randrange(24 * 70))
            if invoice % 17
            else DST_GAP_TIME
        )
        country = rng.choice(["NL", "NL", "NL", "DE", "NA", " nl", ""])
        for product in rng.choices(
            ids, [1 / (3 + i) for i in range(len(ids))], k=rng.choice([1, 1, 2, 6])
        ):
            purchase = make_line(
                customer,
                product,
                rng.choice([1, 1, 2, 3, 6, 12, 0]),
                invoice_no=f"{prefix}{invoice}",
                description=products[product] if rng.random() < 0.95 else "RENAMED CUP",
                unit_price=_generate_price(rng),
                invoice_date=timestamp,
                country=country,
            )
            if rng.random() < 0.1:
                purchase[rng.choice(list(purchase))] = None
            lines.append(purchase)
    for purchase in rng.sample(lines, len(lines) // 8):
        return_line = _generate_return(rng, purchase)
        lines.insert(
            rng.randrange(len(lines)), rng.choice([dict(purchase), return_line])
        )
    return lines


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build a dataset small enough for brute-force checks, with a rating matrix of rank above 25.

    The data is skewed: one customer has a third of the invoices. The tables include nulls, duplicates and unknown IDs.
    """
    rng = random.Random(7)
    products = {
        **_generate_descriptions(rng, [f"P{n}" for n in range(12)]),
        **_EDGE_CASE_PRODUCTS,
    }
    products |= _generate_descriptions(rng, [f"Q{n}" for n in range(46)])
    new_products = _generate_descriptions(rng, [f"N{n}" for n in range(6)])
    customers = [2**40, -3, 0, *range(5, 65)]
    current_customers = [*customers, *range(100, 112)]
    current_products = {**new_products, **products}

    history = _generate_invoices(rng, customers, products, 330, "H") + [
        make_line(70, "P1", unit_price=math.nan),
        make_line(70, "P1", unit_price=math.nan),
        make_line(70, "ONLY-PRICELESS", unit_price=math.inf),
        make_line(71, "P2", unit_price=0.0),
        make_line(71, "P2", unit_price=-0.0),
        make_line(72, "ONLY-RETURNED", -2),
        make_line(73, "A", description="THE"),
        make_line(None, "ONLY-GUESTS"),
        make_line(5, "P3", 50_000),
        make_line(5, "P3", -50_000),
    ]

    export_lines = (
        _generate_invoices(rng, current_customers, current_products, 220, "E")
        + history[:25]
    )
    bodies = [as_body(export_lines[start::8]) for start in range(8)]
    bodies += [
        None,
        "[]",
        bodies[0][:300],
        '{"error": "timed out"}',
        bodies[1],
        '[null, {"event": "x"}, 3]',
    ]
    bodies.append(
        as_body(
            [
                make_line(6, "P4", "3 pcs"),
                make_line("guest", 17, invoice_date="2024-02-30T10:00:00"),
            ]
        )
    )

    feed_lines = (
        _generate_invoices(rng, current_customers, current_products, 160, "L")
        + history[-10:]
    )
    feed_lines += [
        make_line(101, "P1", invoice_date=text)
        for text in ("2024-03-01", "pending", "2024-02-30T10:00:00")
    ]
    for delay in (
        timedelta(hours=24),
        timedelta(hours=24, seconds=1),
        timedelta(days=-2),
    ):
        feed_lines.append(
            make_line(102, "P5", invoice_no=str(delay), received_at=NOON + delay)
        )
    feed_lines += [None, {**feed_lines[3], "received_at": NOON + timedelta(days=400)}]

    def sample_ids() -> dict:
        return {
            "customer_id": rng.choice(
                [*current_customers, *[customers[0]] * 20, 70, 71, 73, None]
            ),
            "product_id": rng.choice([*current_products, "ONLY-GUESTS", None, None]),
        }

    requests = [
        {"request_id": n, **sample_ids(), "requested_at": NOON} for n in range(400)
    ]
    offers = []
    for page_view in range(150):
        impression = {
            "customer_id": sample_ids()["customer_id"],
            "shown_at": NOON + timedelta(hours=page_view // 2),
        }
        for _ in range(4):
            country = rng.choice(["NL", "DE", None])
            bought = rng.choice([0, 0, 0, 1, 1, None, 2])
            offers.append(
                {
                    "offer_id": len(offers),
                    **sample_ids(),
                    **impression,
                    "country": country,
                    "bought": bought,
                }
            )
    offers[5]["shown_at"] = None
    listed_products = [
        *current_products.items(),
        ("N0", "SECOND WORDING"),
        ("N9", "UNHEARD WORDS"),
        ("N8", None),
    ]
    listings = [
        {
            "listing_id": n,
            "merchant_id": rng.choice([1, 1, 1, 2, 3]),
            "product_id": p,
            "description": text,
        }
        for n, (p, text) in enumerate(listed_products + listed_products[:30])
    ]
    return {
        "purchases": as_purchases(history),
        "event_exports": as_exports(bodies),
        "purchase_events": as_deliveries(feed_lines),
        "offer_outcomes": offers,
        "score_requests": requests + requests[:15],
        "merchant_listings": [*listings, {"listing_id": 999, "merchant_id": 9}],
        "stop_words": [{"word": word} for word in STOP_WORDS],
    }
