"""CTEs shared by the DuckDB reference queries, written for clarity rather than speed."""

from basketlens.functions.text import TOKEN_PATTERN
from basketlens.sources.tables import PURCHASE_FIELDS

FIELDS = ", ".join(PURCHASE_FIELDS)


def event_time_sql(expr: str) -> str:
    """Build SQL that parses ``expr`` as a strict yyyy-MM-ddTHH:mm:ss timestamp, yielding null if invalid."""
    fmt = "'%Y-%m-%dT%H:%M:%S'"
    parsed = f"try_strptime({expr}, {fmt})"
    return f"CASE WHEN strftime({parsed}, {fmt}) = {expr} AND year({parsed}) > 0 THEN {parsed} END"


def preparation_ctes(source_table: str, prefix: str = "") -> str:
    """Build the ``cleaned``, ``ratings``, ``catalog`` and ``customers`` CTEs from purchase lines with ``line_no``."""
    return f"""
{prefix}cleaned AS (
    SELECT min(line_no) AS line_no, {FIELDS},
           CASE WHEN isfinite(quantity * unit_price) THEN quantity * unit_price END AS amount,
           log2(CASE WHEN amount > -1 THEN 1 + amount END) AS value
    FROM {source_table} WHERE quantity > 0 GROUP BY {FIELDS}),
{prefix}ratings AS (
    SELECT customer_id, product_id, avg(value) AS rating, count(*) AS n_lines
    FROM {prefix}cleaned
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND value IS NOT NULL GROUP BY ALL),
{prefix}catalog AS (
    SELECT product_id, arg_min_null(description, line_no) AS description,
           min(line_no) AS first_line_no, row_number() OVER (ORDER BY product_id) - 1 AS y
    FROM {source_table} WHERE quantity > 0 AND product_id IS NOT NULL GROUP BY product_id),
{prefix}customers AS (
    SELECT customer_id, count(*) < 5 AS cold, row_number() OVER (ORDER BY customer_id) - 1 AS x
    FROM {prefix}cleaned SEMI JOIN {prefix}ratings USING (customer_id) GROUP BY customer_id)"""


def terms_cte(
    cte_name: str, products_table: str, extra_stop_words: tuple[str, ...] = ()
) -> str:
    """Build a CTE with the tokens, words and terms of each product's description."""
    return f"""
{cte_name} AS (
    SELECT product_id, tokens, words,
           words || list_transform(range(1, len(words)), lambda i: words[i] || ' ' || words[i + 1])
               AS terms
    FROM (
        SELECT *, list_filter(tokens, lambda token: NOT list_contains(stops, token)) AS words
        FROM (
            SELECT product_id,
                   regexp_extract_all(lower(coalesce(description, '')), '{TOKEN_PATTERN}') AS tokens,
                   (SELECT list_concat(list(word), {list(extra_stop_words)}::VARCHAR[]) FROM stop_words)
                       AS stops
            FROM {products_table})))"""


def tfidf_cte(cte_name: str, terms_table: str) -> str:
    """Build a CTE with the L2-normalized TF-IDF weights of the in-vocabulary terms in ``terms_table``."""
    return f"""
{cte_name} AS (
    SELECT product_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY product_id)) AS weight
    FROM (
        SELECT product_id, term, sum(idf) AS raw
        FROM (SELECT product_id, unnest(terms) AS term FROM {terms_table}) JOIN vocabulary USING (term)
        GROUP BY ALL))"""


def content(extra_stop_words: tuple[str, ...] = ()) -> str:
    """Build the content model's CTEs, including ``content``, which holds the non-zero scores."""
    return f"""{terms_cte("product_terms", "catalog", extra_stop_words)},
vocabulary AS (
    SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_index, df,
           ln((1 + n) / (1 + df)) + 1 AS idf
    FROM (
        SELECT term, count(*) AS df, (SELECT count(*) FROM catalog) AS n
        FROM (SELECT unnest(list_distinct(terms)) AS term FROM product_terms) GROUP BY term)
    WHERE df BETWEEN 0.0003 * n AND 0.5 * n),{tfidf_cte("vectors", "product_terms")},
profiles AS (
    SELECT customer_id, term, sum(weight) / any_value(n) AS weight
    FROM (SELECT *, count(*) OVER (PARTITION BY customer_id) AS n FROM ratings)
    JOIN vectors USING (product_id) GROUP BY ALL),
content AS (
    SELECT customer_id, product_id, sum(profiles.weight * vectors.weight) AS score
    FROM profiles JOIN vectors USING (term) GROUP BY ALL),
cosines AS (
    SELECT a.product_id, b.product_id AS other_id, sum(a.weight * b.weight) AS cosine
    FROM vectors a JOIN vectors b USING (term) GROUP BY ALL)"""


HISTORY = preparation_ctes("purchases")

REQUESTED = """
requested AS (
    SELECT DISTINCT customer_id, product_id FROM score_requests
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL),
known AS (
    SELECT * FROM requested SEMI JOIN customers USING (customer_id) SEMI JOIN catalog USING (product_id))"""

FEED = f"""
feed AS (
    SELECT * REPLACE ({event_time_sql("invoice_date")} AS invoice_date)
    FROM (SELECT delivery_no AS line_no, received_at, unnest(properties) FROM purchase_events))"""

SLOTS = """
    unnest(['day_period', 'weekday', 'month']) AS dimension,
    unnest([hour(invoice_date) // 6, isodow(invoice_date), month(invoice_date)])::INT AS slot"""
