"""DuckDB reference SQL for the ``exports`` queries that do not require matrix factorization."""

from basketlens.queries.inputs_sql import (
    FIELDS,
    HISTORY,
    content,
    event_time_sql,
    preparation_ctes,
)


def _json_field_sql(name: str, json_types: str, sql_type: str) -> str:
    return (
        f"CASE WHEN json_type(p, '$.{name}') IN ({json_types})"
        f" THEN try_cast(json_extract_string(p, '$.{name}') AS {sql_type}) END AS {name}"
    )


_INTEGER = "'BIGINT', 'UBIGINT'"
_TEXT = f"'VARCHAR', {_INTEGER}"

_EXPORTED = f"""
files AS MATERIALIZED (
    SELECT export_id, if(json_valid(body), body, '[]')::JSON AS body FROM event_exports),
elements AS (
    SELECT export_id, (generate_subscripts(events, 1) - 1)::INT AS position,
           json_extract(unnest(events), '$.properties') AS p
    FROM (SELECT export_id, json_extract(body, '$[*]') AS events FROM files)),
exported AS (
    SELECT export_id, position,
           {_json_field_sql("invoice_no", _TEXT, "VARCHAR")},
           {_json_field_sql("customer_id", _INTEGER, "BIGINT")},
           {_json_field_sql("product_id", _TEXT, "VARCHAR")},
           {_json_field_sql("description", _TEXT, "VARCHAR")},
           {_json_field_sql("quantity", _INTEGER, "BIGINT")},
           {_json_field_sql("unit_price", f"'DOUBLE', {_INTEGER}", "DOUBLE")},
           {event_time_sql("json_extract_string(p, '$.invoice_date')")} AS invoice_date,
           {_json_field_sql("country", _TEXT, "VARCHAR")},
           row_number() OVER (ORDER BY export_id, position) AS line_no
    FROM elements WHERE json_type(p) = 'OBJECT')"""

LOAD_EVENT_EXPORTS = f"WITH {_EXPORTED} SELECT * EXCLUDE (line_no) FROM exported"


def _stage_report_sql(name: str, lines: str) -> str:
    return f"""
SELECT '{name}' AS stage, count(*) AS n_rows, count(DISTINCT customer_id) AS n_customers,
       count(DISTINCT product_id) AS n_products, count(DISTINCT description) AS n_descriptions,
       min(quantity) AS min_quantity, max(quantity) AS max_quantity,
       sum(quantity)::BIGINT AS net_quantity
FROM {lines}"""


EXPLORE_EXPORTS = f"""WITH {_EXPORTED}, {preparation_ctes("exported")}
{_stage_report_sql("raw", "exported")}
UNION ALL {_stage_report_sql("bought", "exported WHERE quantity > 0")}
UNION ALL {_stage_report_sql("cleaned", "cleaned")}
UNION ALL
SELECT 'ratings', count(*), count(DISTINCT customer_id), count(DISTINCT product_id),
       NULL, NULL, NULL, NULL
FROM ratings"""

MERGE_EXPORTS_INTO_RATINGS = f"""WITH {_EXPORTED}, {HISTORY},
everything AS (SELECT line_no, {FIELDS} FROM purchases UNION ALL SELECT line_no, {FIELDS} FROM exported),
{preparation_ctes("everything", "merged_")}
SELECT merged_ratings.*,
       CASE WHEN ratings.n_lines IS NULL THEN 'inserted'
            WHEN merged_ratings.n_lines > ratings.n_lines THEN 'updated'
            ELSE 'unchanged' END AS status
FROM merged_ratings LEFT JOIN ratings USING (customer_id, product_id)"""

CONTENT_FILTER_MATRIX = f"""WITH {_EXPORTED}, {preparation_ctes("exported")}, {content()},
cells AS (
    SELECT customer_id, product_id, max(score) AS score
    FROM (
        SELECT * FROM content
        UNION ALL SELECT customer_id, (SELECT min(product_id) FROM catalog), 0 FROM customers)
    GROUP BY ALL)
SELECT customer_id, x AS row_index, (SELECT count(*) FROM catalog) AS n_values,
       sum(score) OVER (PARTITION BY customer_id) AS score_sum,
       product_id AS best_product_id, score AS best_score
FROM cells JOIN customers USING (customer_id)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY round(score, 6) DESC, product_id) = 1"""
