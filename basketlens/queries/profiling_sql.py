"""DuckDB SQL equivalents of the exact (non-approximate) queries in ``profiling``."""

from basketlens.queries.inputs_sql import HISTORY, SLOTS

DISTINCT_COUNTS = """
SELECT count(*) AS n_rows, count(DISTINCT customer_id) AS n_customers,
       count(DISTINCT product_id) AS n_products, count(DISTINCT description) AS n_descriptions,
       count(DISTINCT invoice_no) AS n_invoices
FROM purchases"""

_SUMMARY = """
       avg(v) AS mean, stddev_samp(v) AS std, min(v) AS minimum, quantile_cont(v, 0.25) AS q25,
       quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS maximum"""


def _describe_column_sql(stage: str, table: str, column: str) -> str:
    return f"""
SELECT '{stage}' AS stage, '{column}' AS column_name, count(*) AS n, {_SUMMARY}
FROM (SELECT {column}::DOUBLE AS v FROM {table}) WHERE isfinite(v)"""


DESCRIBE_NUMERIC = f"WITH {HISTORY}" + " UNION ALL ".join(
    [
        _describe_column_sql("raw", "purchases", "quantity"),
        _describe_column_sql("raw", "purchases", "unit_price"),
        _describe_column_sql("cleaned", "cleaned", "quantity"),
        _describe_column_sql("cleaned", "cleaned", "unit_price"),
        _describe_column_sql("cleaned", "cleaned", "value"),
        _describe_column_sql("ratings", "ratings", "rating"),
    ]
)


def _net_quantity_sql(key: str) -> str:
    return f"""
SELECT {key}, coalesce(sum(quantity), 0)::BIGINT AS net_quantity,
       row_number() OVER (ORDER BY net_quantity DESC, {key}) AS rank
FROM purchases WHERE {key} IS NOT NULL GROUP BY {key}"""


PRODUCT_NET_QUANTITY = _net_quantity_sql("product_id")

CUSTOMER_NET_QUANTITY = _net_quantity_sql("customer_id")

CUSTOMER_QUANTITY_FREQUENCY = """
SELECT customer_id, quantity, count(*) AS n_lines,
       row_number() OVER (ORDER BY count(*), customer_id, quantity) AS rank
FROM purchases WHERE customer_id IS NOT NULL AND quantity IS NOT NULL GROUP BY customer_id, quantity"""

CUSTOMER_ACTIVITY = f"""WITH {HISTORY}
SELECT customer_id, count(*) AS n_lines,
       count(DISTINCT product_id) FILTER (value IS NOT NULL) AS n_products,
       row_number() OVER (ORDER BY count(*) DESC, customer_id) AS rank
FROM cleaned WHERE customer_id IS NOT NULL GROUP BY customer_id"""

COLD_START_SUMMARY = f"""WITH {HISTORY}
SELECT if(v < 5, 'cold', 'warm') AS segment, count(*) AS n_customers, {_SUMMARY}
FROM (SELECT count(*)::DOUBLE AS v FROM cleaned WHERE customer_id IS NOT NULL GROUP BY customer_id)
GROUP BY segment"""

PRODUCT_POPULARITY = f"""WITH {HISTORY},
repeaters AS (
    SELECT product_id FROM cleaned WHERE customer_id IS NOT NULL
    GROUP BY product_id, customer_id HAVING count(DISTINCT invoice_no) >= 2)
SELECT product_id, count(*) AS n_lines, count(DISTINCT invoice_no) AS n_invoices,
       count(DISTINCT customer_id) AS n_customers,
       (SELECT count(*) FROM repeaters WHERE repeaters.product_id = cleaned.product_id)
           AS n_repeat_customers,
       row_number() OVER (ORDER BY n_customers DESC, product_id) AS rank
FROM cleaned WHERE product_id IS NOT NULL GROUP BY product_id"""

LARGEST_LINES = """
SELECT if(quantity > 0, 'purchase', 'return') AS kind,
       row_number() OVER (PARTITION BY kind ORDER BY abs(quantity::HUGEINT) DESC, line_no)::INT AS rank,
       line_no, customer_id, product_id, quantity
FROM purchases WHERE quantity <> 0 QUALIFY rank <= 10"""

REVERSED_PURCHASES = """
SELECT bought.line_no, customer_id, product_id, bought.quantity, count(*) AS n_returns,
       min(back.line_no) AS first_return_line_no
FROM purchases bought JOIN purchases back USING (customer_id, product_id)
WHERE bought.quantity >= 1 AND back.quantity = -bought.quantity GROUP BY ALL"""

DESCRIPTION_CONFLICTS = f"""WITH {HISTORY}
SELECT product_id, cleaned.description, count(*) AS n_lines, min(line_no) AS first_line_no,
       bool_or(cleaned.description IS NOT DISTINCT FROM catalog.description) AS kept
FROM cleaned JOIN catalog USING (product_id) WHERE cleaned.description IS NOT NULL
GROUP BY product_id, cleaned.description QUALIFY count(*) OVER (PARTITION BY product_id) >= 2"""

PURCHASES_BY_COUNTRY = f"""WITH {HISTORY}
SELECT country, count(*) AS n_lines, count(DISTINCT customer_id) AS n_customers,
       sum(quantity)::BIGINT AS total_quantity, coalesce(sum(amount), 0) AS total_amount
FROM cleaned GROUP BY country"""

PURCHASES_BY_HOUR = f"""WITH {HISTORY}
SELECT hour(invoice_date)::INT AS hour_of_day, count(*) AS n_lines,
       count(*) / (SELECT count(*) FROM cleaned) AS share
FROM cleaned GROUP BY hour_of_day"""

CONTEXT_TOP_PRODUCTS = f"""
SELECT country, dimension, slot,
       row_number() OVER (
           PARTITION BY country, dimension, slot
           ORDER BY count(DISTINCT customer_id) DESC, product_id)::INT AS rank,
       product_id, count(DISTINCT customer_id) AS n_customers
FROM (SELECT *, {SLOTS} FROM purchases WHERE quantity > 0)
WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND slot IS NOT NULL AND country IS NOT NULL
GROUP BY country, dimension, slot, product_id QUALIFY rank <= 5"""

CUSTOMER_TIME_PREFERENCES = f"""WITH {HISTORY},
counts AS (
    SELECT customer_id, dimension, slot, count(*) AS n_lines
    FROM (SELECT customer_id, {SLOTS} FROM cleaned)
    WHERE customer_id IS NOT NULL AND slot IS NOT NULL GROUP BY ALL)
SELECT *, n_lines / sum(n_lines) OVER (PARTITION BY customer_id, dimension) AS share,
       share * sum(n_lines) OVER (PARTITION BY dimension)
             / sum(n_lines) OVER (PARTITION BY dimension, slot) AS lift
FROM counts"""
