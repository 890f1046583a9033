"""DuckDB SQL equivalents of the final tables in ``streams`` that need no matrix factorization."""

from basketlens.queries.inputs_sql import FEED, FIELDS, HISTORY, preparation_ctes

_LIVE = f"{FEED}, {preparation_ctes('feed', 'live_')}"

STREAM_CLEAN_PURCHASES = f"WITH {_LIVE} SELECT * EXCLUDE (line_no) FROM live_cleaned"

STREAM_RATINGS_UPSERT = f"WITH {_LIVE} SELECT * FROM live_ratings"

STREAM_HOURLY_PURCHASES = f"""WITH {FEED},
timely AS (SELECT * FROM feed WHERE received_at <= invoice_date + INTERVAL 24 HOUR),
{preparation_ctes("timely")}
SELECT date_trunc('hour', invoice_date) AS window_start, country, count(*) AS n_lines,
       sum(quantity)::BIGINT AS total_quantity, coalesce(sum(amount), 0) AS total_amount
FROM cleaned GROUP BY ALL"""

STREAM_REVERSED_PURCHASES = f"""WITH {FEED}
SELECT DISTINCT customer_id, product_id, bought.quantity, bought.invoice_date AS purchased_at,
                back.invoice_date AS returned_at
FROM feed bought JOIN feed back USING (customer_id, product_id)
WHERE bought.quantity > 0 AND back.quantity = -bought.quantity
  AND back.invoice_date BETWEEN bought.invoice_date AND bought.invoice_date + INTERVAL 720 HOUR"""

STREAM_CATALOG_UPSERT = f"""WITH {HISTORY}, {_LIVE}
SELECT product_id, description, 'history' AS origin, NULL::BIGINT AS first_delivery_no FROM catalog
UNION ALL
SELECT product_id, description, 'stream', first_line_no
FROM live_catalog ANTI JOIN catalog USING (product_id)"""

STREAM_COLD_START_EXITS = f"""WITH {HISTORY}, {_LIVE},
counted AS (
    SELECT customer_id, line_no,
           (SELECT count(*) FROM cleaned WHERE cleaned.customer_id = fresh.customer_id) AS history_lines,
           row_number() OVER (PARTITION BY customer_id ORDER BY line_no) AS new_lines
    FROM (
        SELECT customer_id, max(line_no) AS line_no
        FROM (SELECT *, true AS old FROM cleaned UNION ALL SELECT *, false FROM live_cleaned)
        WHERE customer_id IS NOT NULL GROUP BY {FIELDS} HAVING NOT bool_or(old)) fresh)
SELECT counted.customer_id, history_lines, line_no AS delivery_no, received_at
FROM counted JOIN feed USING (line_no) WHERE history_lines + new_lines = 5"""
