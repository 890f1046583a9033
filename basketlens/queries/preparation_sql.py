"""DuckDB SQL equivalents of the queries in ``preparation``."""

from basketlens.queries.inputs_sql import FEED, FIELDS, HISTORY, REQUESTED

FLATTEN_PROPERTIES = f"WITH {FEED} SELECT line_no AS delivery_no, {FIELDS} FROM feed"

CLEAN_PURCHASES = f"WITH {HISTORY} SELECT * FROM cleaned"

PURCHASE_RATINGS = f"WITH {HISTORY} SELECT * FROM ratings"

QUANTITY_RATINGS = f"""WITH {HISTORY}
SELECT customer_id, product_id, avg(ln(quantity)) AS rating, count(*) AS n_lines
FROM cleaned WHERE customer_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL"""

PRODUCT_CATALOG = (
    f"WITH {HISTORY} SELECT product_id, description, first_line_no FROM catalog"
)

ID_INDEX = f"""WITH {HISTORY}
SELECT 'customer' AS axis, customer_id::VARCHAR AS id, x AS sorted_index,
       row_number() OVER (ORDER BY min(line_no)) - 1 AS first_seen_index
FROM cleaned JOIN customers USING (customer_id) GROUP BY customer_id, x
UNION ALL
SELECT 'product', product_id, y, row_number() OVER (ORDER BY first_line_no) - 1 FROM catalog"""

CUSTOMER_HISTORY = f"""WITH {HISTORY}
SELECT customer_id, product_id, rating FROM ratings SEMI JOIN score_requests USING (customer_id)"""

BINARIZE_LABELS = f"""WITH {HISTORY}, {REQUESTED}
SELECT customer_id, product_id, (rating IS NOT NULL)::INT AS label
FROM requested LEFT JOIN ratings USING (customer_id, product_id)"""

_CUSTOMER_COUNTS = f"""WITH {HISTORY}
SELECT customer_id, count(*) AS n_lines, count(DISTINCT product_id) AS n_products
FROM cleaned WHERE customer_id IS NOT NULL GROUP BY ALL"""

COLD_START_CUSTOMERS = f"{_CUSTOMER_COUNTS} HAVING n_lines < 5"

COLD_START_BY_PRODUCTS = f"{_CUSTOMER_COUNTS} HAVING n_products < 5"

PIVOT_RATINGS = f"""WITH {HISTORY}
SELECT customer_id, (SELECT count(*) FROM catalog) AS n_columns,
       coalesce(list(y ORDER BY y) FILTER (rating <> 0), []) AS column_indices,
       coalesce(list(rating ORDER BY y) FILTER (rating <> 0), []) AS cell_values
FROM ratings JOIN catalog USING (product_id) GROUP BY customer_id"""

_SIDES = f"""{HISTORY},
sides AS (
    SELECT *, ('0x' || left(md5('42:' || line_no), 8))::BIGINT / 2 ** 32 < 0.2 AS tested FROM cleaned)"""

RANDOM_SPLIT = f"""WITH {_SIDES}
SELECT line_no, customer_id, product_id, if(tested, 'test', 'train') AS split FROM sides"""

SPLIT_RATINGS = f"""WITH {_SIDES}
SELECT customer_id, product_id, rating, n_lines,
       count(value) FILTER (NOT tested) AS train_lines, count(value) FILTER (tested) AS test_lines,
       coalesce(avg(value) FILTER (NOT tested), 0) AS train_rating,
       coalesce(avg(value) FILTER (tested), 0) AS test_rating
FROM ratings JOIN sides USING (customer_id, product_id) GROUP BY ALL"""

SPLIT_SUMMARY = f"""WITH {_SIDES},
per_customer AS (
    SELECT 'random' AS method, customer_id, count(*) AS n, count(*) FILTER (tested) AS n_test
    FROM sides GROUP BY customer_id
    UNION ALL
    SELECT 'stratified', customer_id, count(*), least(count(*) - 1, floor(0.2 * count(*) + 0.5))::BIGINT
    FROM ratings GROUP BY customer_id)
SELECT method, coalesce(sum(n - n_test), 0)::BIGINT AS train_rows,
       coalesce(sum(n_test), 0)::BIGINT AS test_rows,
       count(customer_id) FILTER (n > n_test) AS train_customers,
       count(customer_id) FILTER (n_test > 0) AS test_customers,
       count(customer_id) FILTER (n = n_test) AS untrained_customers
FROM (VALUES ('stratified'), ('random')) AS methods(method) LEFT JOIN per_customer USING (method)
GROUP BY method"""
