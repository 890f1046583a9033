"""DuckDB reference SQL for the ``collaborative`` queries that do not require matrix factorization."""

from basketlens.queries.inputs_sql import HISTORY, REQUESTED

USER_NEIGHBOUR_SCORES = f"""WITH {HISTORY}, {REQUESTED},
units AS (
    SELECT customer_id, product_id,
           rating / nullif(sqrt(sum(rating * rating) OVER (PARTITION BY customer_id)), 0) AS unit
    FROM ratings),
likeness AS (
    SELECT a.customer_id, b.customer_id AS rater, sum(a.unit * b.unit) AS cosine
    FROM units a JOIN units b USING (product_id) GROUP BY ALL)
SELECT known.customer_id, known.product_id, coalesce(sum(cosine * rating), 0) AS score,
       count(rating) AS n_raters
FROM known
LEFT JOIN ratings ON ratings.product_id = known.product_id AND ratings.customer_id <> known.customer_id
LEFT JOIN likeness ON likeness.customer_id = known.customer_id AND rater = ratings.customer_id
GROUP BY ALL"""

BOUGHT_TOGETHER = """
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS n_baskets
    FROM (
        SELECT DISTINCT invoice_no, product_id FROM purchases
        WHERE quantity > 0 AND invoice_no IS NOT NULL AND product_id IS NOT NULL))
SELECT a.product_id,
       row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id)::INT AS rank,
       b.product_id AS other_product_id, count(*) AS n_together,
       count(*) / any_value(a.n_baskets) AS confidence,
       confidence * (SELECT count(DISTINCT invoice_no) FROM items) / any_value(b.n_baskets) AS lift
FROM items a JOIN items b ON a.invoice_no = b.invoice_no AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id QUALIFY rank <= 5"""
