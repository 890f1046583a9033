"""Reference implementations of the models in plain Python with dense matrices, independent of the library."""

from __future__ import annotations

import functools
import hashlib
import json
import math
from collections import Counter, defaultdict
from datetime import datetime
from functools import cached_property

import numpy as np
import pyarrow.parquet as pq
import regex

FIELDS = (
    "invoice_no",
    "customer_id",
    "product_id",
    "description",
    "quantity",
    "unit_price",
    "invoice_date",
    "country",
)

# Maps each (customer, product) pair to the interaction strengths of its purchase lines.
Strengths = dict[tuple[int, str], list[float]]


def _parse_timestamp(text: object) -> datetime | None:
    try:
        parsed = datetime.strptime(text, "%Y-%m-%dT%H:%M:%S")
    except (TypeError, ValueError):
        return None
    return parsed if parsed.isoformat() == text else None


def _json_field(name: str, value: object) -> object:
    value_type = type(value)
    if name in ("customer_id", "quantity"):
        return value if value_type is int and -(2**63) <= value < 2**63 else None
    if name == "unit_price":
        return float(str(value)) if value_type in (int, float) else None
    if name == "invoice_date":
        return _parse_timestamp(value)
    return str(value) if value_type in (str, int) else None


def _reject_json_constant(constant: str) -> None:
    raise ValueError(constant)


def parse_body(body: str | None) -> dict[int, dict]:
    """Parse a JSON export file into purchase lines keyed by array index."""
    try:
        events = json.loads(body, parse_constant=_reject_json_constant)
    except (TypeError, ValueError):
        return {}
    return {
        position: {
            name: _json_field(name, event["properties"].get(name)) for name in FIELDS
        }
        for position, event in enumerate(events if isinstance(events, list) else [])
        if isinstance(event, dict) and isinstance(event.get("properties"), dict)
    }


def clean(lines: list[dict]) -> list[dict]:
    """Filter to lines with a positive quantity and deduplicate them, keeping the first occurrence."""
    unique_lines = {}
    for line in lines:
        if (line["quantity"] or 0) > 0:
            unique_lines.setdefault(
                tuple("NaN" if line[n] != line[n] else line[n] for n in FIELDS), line
            )
    return list(unique_lines.values())


def strengths(cleaned_lines: list[dict]) -> Strengths:
    pair_strengths = defaultdict(list)
    for line in cleaned_lines:
        pair = (line["customer_id"], line["product_id"])
        price = line["unit_price"]
        if None not in (*pair, price) and -1 < line["quantity"] * price < math.inf:
            pair_strengths[pair].append(math.log2(1 + line["quantity"] * price))
    return dict(pair_strengths)


def tfidf(
    texts: list[str | None],
    stop_words: set[str],
    pairs: bool = True,
    min_df: float = 0.0003,
) -> np.ndarray:
    documents = []
    for text in texts:
        words = [
            w
            for w in regex.findall(r"[\p{L}\p{N}_]{2,}", (text or "").lower())
            if w not in stop_words
        ]
        documents.append(
            Counter(words + [f"{a} {b}" for a, b in zip(words, words[1:]) if pairs])
        )
    n = len(documents)
    doc_freq = Counter(term for document in documents for term in document)
    vocabulary = {
        term: i
        for i, term in enumerate(
            t for t in doc_freq if min_df * n <= doc_freq[t] <= 0.5 * n
        )
    }
    vectors = np.zeros((n, len(vocabulary)))
    for row, document in enumerate(documents):
        for term in document.keys() & vocabulary.keys():
            vectors[row, vocabulary[term]] = document[term] * (
                math.log((1 + n) / (1 + doc_freq[term])) + 1
            )
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def auroc(scores: np.ndarray, is_positive: np.ndarray) -> float | None:
    scores = np.round(np.asarray(scores, dtype=float), 6)
    is_positive = np.asarray(is_positive, dtype=bool)
    pos_scores = scores[is_positive]
    neg_scores = np.sort(scores[~is_positive])
    if not len(pos_scores) or not len(neg_scores):
        return None
    doubled_ranks = np.searchsorted(neg_scores, pos_scores, "left") + np.searchsorted(
        neg_scores, pos_scores, "right"
    )
    return float(doubled_ranks.mean() / 2 / len(neg_scores))


def mean_square(errors: np.ndarray) -> float | None:
    return float(np.mean(errors**2)) if errors.size else None


def hash_to_unit_interval(customer: int, product: str) -> float:
    return (
        int(hashlib.md5(f"42:{customer}:{product}".encode()).hexdigest()[:8], 16)
        / 2**32
    )


class Dense:
    """Dense ratings and scores for every customer-product pair. Reuses the factors of ``fitted`` if given."""

    def __init__(
        self,
        pair_strengths: Strengths,
        line_counts: Counter,
        catalog: dict,
        stop_words: set[str],
        fitted: Dense | None = None,
    ):
        self.strengths = {
            pair: values
            for pair, values in pair_strengths.items()
            if pair[1] in catalog
        }
        self.catalog, self.stops, self.fitted = catalog, stop_words, fitted or self
        self.customers = sorted({customer for customer, _ in self.strengths})
        self.products = sorted(catalog)
        self.row = {customer: i for i, customer in enumerate(self.customers)}
        self.column = {product: i for i, product in enumerate(self.products)}
        self.cold = np.array(
            [line_counts[customer] < 5 for customer in self.customers], dtype=bool
        )
        self.ratings, self.rated = self.place(self.strengths)

    @classmethod
    def of(
        cls, lines: list[dict], stop_words: set[str], fitted: Dense | None = None
    ) -> Dense:
        cleaned_lines, catalog = clean(lines), {}
        for line in cleaned_lines:
            if line["product_id"] is not None:
                catalog.setdefault(line["product_id"], line["description"])
        line_counts = Counter(line["customer_id"] for line in cleaned_lines)
        return cls(
            strengths(cleaned_lines),
            line_counts,
            fitted.catalog if fitted else catalog,
            stop_words,
            fitted,
        )

    def place(self, pair_strengths: Strengths) -> tuple[np.ndarray, np.ndarray]:
        """Build a zero-filled rating matrix and a mask of observed entries, using this model's indices."""
        ratings = np.zeros((len(self.customers), len(self.products)))
        observed = np.zeros(ratings.shape, dtype=bool)
        for pair in filter(self.knows, pair_strengths):
            ratings[self.cell(pair)], observed[self.cell(pair)] = (
                sum(pair_strengths[pair]) / len(pair_strengths[pair]),
                True,
            )
        return ratings, observed

    def knows(self, pair: tuple) -> bool:
        return pair[0] in self.row and pair[1] in self.column

    def cell(self, pair: tuple) -> tuple[int, int]:
        return self.row[pair[0]], self.column[pair[1]]

    def source(self, customer: int) -> str:
        return "content" if self.cold[self.row[customer]] else "svd"

    @cached_property
    def decomposition(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return np.linalg.svd(self.ratings, full_matrices=False)

    def svd(self, k: int = 25) -> np.ndarray:
        _, singular_values, vt = self.fitted.decomposition
        vt = vt[:k][singular_values[:k] > 1e-6 * singular_values[:1]]
        return self.ratings @ vt.T @ vt

    def vectors(self, **tfidf_options: object) -> np.ndarray:
        return tfidf(
            [self.catalog[product] for product in self.products],
            self.stops,
            **tfidf_options,
        )

    def content(self, **tfidf_options: object) -> np.ndarray:
        vectors = self.vectors(**tfidf_options)
        return (
            self.rated @ (vectors @ vectors.T) / self.rated.sum(axis=1, keepdims=True)
        )

    @cached_property
    def scores(self) -> dict[str, np.ndarray]:
        content, svd = self.content(), self.svd()
        switch = np.where(self.cold[:, None], content, svd)
        return {
            "content": content,
            "svd": svd,
            "product": svd * content,
            "switch": switch,
        }

    def top(self, scores: np.ndarray, n: int = 5) -> list[tuple]:
        """Return ``(customer, rank, product, score)`` for each customer's top ``n`` unrated products."""
        ranked_rows = []
        for customer, row, is_rated in zip(self.customers, scores, self.rated):
            order = np.argsort(-np.round(row, 6), kind="stable")
            top_indices = order[~is_rated[order]][:n]
            ranked_rows += [
                (customer, rank, self.products[j], float(row[j]))
                for rank, j in enumerate(top_indices, 1)
            ]
        return ranked_rows

    def recommendations(self) -> list[tuple]:
        return [(*row, self.source(row[0])) for row in self.top(self.scores["switch"])]

    def hold_out(
        self, low: float = 0.0, high: float = 0.2
    ) -> tuple[Dense, np.ndarray, np.ndarray]:
        """Return a model fitted on the training split, plus the held-out rating matrix and mask aligned to it."""
        train = {
            pair: v
            for pair, v in self.strengths.items()
            if not low <= hash_to_unit_interval(*pair) < high
        }
        line_counts = Counter(
            customer for (customer, _), values in train.items() for _ in values
        )
        model = Dense(train, line_counts, self.catalog, self.stops)
        return model, *model.place(
            {pair: v for pair, v in self.strengths.items() if pair not in train}
        )


def interest_gain(rows: list[tuple], reference: Dense, n_interests: int) -> float:
    """Validate an interest model's rows and return its mean log-likelihood gain over a popularity baseline."""
    probs_by_side = {
        side: defaultdict(lambda: np.full(n_interests, np.nan))
        for side in ("customer", "product")
    }
    for side, entity_id, interest, probability in rows:
        assert probability >= 0
        probs_by_side[side][entity_id][interest] = probability
    customer_probs, product_probs = probs_by_side.values()
    buyer_counts = Counter(product for _, product in reference.strengths)
    assert (set(customer_probs), set(product_probs)) == (
        set(map(str, reference.customers)),
        set(buyer_counts),
    )
    assert len(rows) == n_interests * (len(customer_probs) + len(product_probs))
    if not rows:
        return 0.0
    assert np.allclose(
        [probs.sum() for probs in customer_probs.values()], 1, rtol=0, atol=1e-9
    )
    assert np.allclose(sum(product_probs.values()), 1, rtol=0, atol=1e-9)
    ratios = [
        customer_probs[str(c)]
        @ product_probs[p]
        * len(reference.strengths)
        / buyer_counts[p]
        for c, p in reference.strengths
    ]
    assert min(ratios) > 0
    return float(np.mean(np.log(ratios)))


class Shop:
    """In-memory view of a directory of Parquet input tables."""

    def __init__(self, data_dir: str):
        self.folder = data_dir
        self.stops = {row["word"] for row in self.rows("stop_words")}

    def rows(self, table_name: str) -> list[dict]:
        table = pq.read_table(f"{self.folder}/{table_name}.parquet")
        return table.sort_by(table.column_names[0]).to_pylist()

    @cached_property
    def history(self) -> Dense:
        return Dense.of(self.rows("purchases"), self.stops)

    @cached_property
    def exported(self) -> Dense:
        parsed_files = (parse_body(row["body"]) for row in self.rows("event_exports"))
        return Dense.of(
            [line for lines in parsed_files for line in lines.values()], self.stops
        )

    @cached_property
    def feed(self) -> list[dict]:
        events = (row["properties"] for row in self.rows("purchase_events"))
        return [
            {**event, "invoice_date": _parse_timestamp(event["invoice_date"])}
            for event in events
            if event
        ]

    @cached_property
    def versions(self) -> dict[str, Dense]:
        exported_lines = [
            line
            for row in self.rows("event_exports")
            for line in parse_body(row["body"]).values()
        ]
        retrained = Dense.of(
            self.rows("purchases") + exported_lines + self.feed, self.stops
        )
        return {"current": self.history, "retrained": retrained}

    @cached_property
    def requested(self) -> set[tuple]:
        pairs = {
            (row["customer_id"], row["product_id"])
            for row in self.rows("score_requests")
        }
        return set(filter(self.history.knows, pairs))

    @cached_property
    def labels(self) -> dict[tuple, int]:
        labels = {}
        for row in self.rows("offer_outcomes"):
            pair = row["customer_id"], row["product_id"]
            if None not in pair and row["bought"] in (0, 1):
                labels[pair] = max(labels.get(pair, 0), row["bought"])
        return labels

    @cached_property
    def offers(self) -> tuple[list[dict], list[dict]]:
        """Split valid offers into those up to and including the 80th percentile of ``shown_at`` and those after."""
        labelled_offers = (
            row for row in self.rows("offer_outcomes") if row["bought"] in (0, 1)
        )
        valid_offers = [
            r
            for r in labelled_offers
            if None not in (r["customer_id"], r["product_id"], r["shown_at"])
        ]
        timestamps = sorted(row["shown_at"] for row in valid_offers)
        cutoff = timestamps and timestamps[-(-4 * len(timestamps) // 5) - 1]
        return [r for r in valid_offers if r["shown_at"] <= cutoff], [
            r for r in valid_offers if r["shown_at"] > cutoff
        ]


load = functools.cache(Shop)
