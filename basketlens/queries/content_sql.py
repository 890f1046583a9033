"""DuckDB reference SQL for the ``content`` queries."""

from basketlens.queries.inputs_sql import (
    HISTORY,
    REQUESTED,
    content,
    terms_cte,
    tfidf_cte,
)
from basketlens.settings import COLOUR_WORDS

_MODEL = f"{HISTORY}, {content()}"

DESCRIPTION_TERMS = f"WITH {_MODEL} SELECT * FROM product_terms"

TERM_VOCABULARY = f"WITH {_MODEL} SELECT * FROM vocabulary"

TFIDF_VECTORS = f"WITH {_MODEL} SELECT * FROM vectors"

TFIDF_EXTRA_STOP_WORDS = (
    f"WITH {HISTORY}, {content(COLOUR_WORDS)} SELECT * FROM vectors"
)

ITEM_PROFILES = f"""WITH {_MODEL}
SELECT product_id, coalesce(list(term ORDER BY term) FILTER (term IS NOT NULL), []) AS terms,
       coalesce(list(weight ORDER BY term) FILTER (term IS NOT NULL), []) AS weights
FROM catalog LEFT JOIN vectors USING (product_id)
WHERE product_id IN (SELECT product_id FROM score_requests) GROUP BY product_id"""

CUSTOMER_PROFILES = f"WITH {_MODEL} SELECT * FROM profiles"

CONTENT_SCORES = f"""WITH {_MODEL}, {REQUESTED}
SELECT customer_id, known.product_id, avg(coalesce(cosine, 0)) AS score
FROM known JOIN ratings USING (customer_id)
LEFT JOIN cosines ON cosines.product_id = known.product_id AND other_id = ratings.product_id
GROUP BY ALL"""

HISTORY_SIMILARITY = f"""WITH {_MODEL}, {REQUESTED}
SELECT requested.customer_id, requested.product_id,
       row_number() OVER (
           PARTITION BY requested.customer_id, requested.product_id
           ORDER BY round(cosine, 6) DESC, other_id)::INT AS rank,
       other_id AS bought_product_id, cosine
FROM requested JOIN cosines USING (product_id)
JOIN ratings ON ratings.customer_id = requested.customer_id AND ratings.product_id = other_id
QUALIFY rank <= 3"""

ITEM_SIMILARITY = f"""WITH {_MODEL}
SELECT product_id,
       row_number() OVER (PARTITION BY product_id ORDER BY round(cosine, 6) DESC, other_id)::INT AS rank,
       other_id AS similar_product_id, cosine
FROM cosines WHERE other_id <> product_id QUALIFY rank <= 10"""

CONTENT_TOP_PRODUCTS = f"""WITH {_MODEL},
candidates AS (
    SELECT customer_id, product_id, coalesce(score, 0) AS score
    FROM (SELECT customer_id, unnest((SELECT list(product_id) FROM catalog)) AS product_id FROM customers)
    ANTI JOIN ratings USING (customer_id, product_id) LEFT JOIN content USING (customer_id, product_id))
SELECT customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY round(score, 6) DESC, product_id)::INT
           AS rank,
       product_id, score
FROM candidates QUALIFY rank <= 5"""

MATRIX_SHAPE = f"""WITH {_MODEL},
sizes AS (
    SELECT (SELECT count(*) FROM customers) AS m, (SELECT count(*) FROM catalog) AS n,
           (SELECT count(*) FROM vocabulary) AS t),
shapes (matrix, n_rows, n_columns, n_nonzero) AS (
    SELECT 'ratings', m, n, (SELECT count(*) FROM ratings WHERE rating <> 0) FROM sizes
    UNION ALL SELECT 'tfidf', n, t, (SELECT count(*) FROM vectors) FROM sizes
    UNION ALL SELECT 'profiles', m, t, (SELECT count(*) FROM profiles) FROM sizes
    UNION ALL SELECT 'content', m, n, (SELECT count(*) FROM content) FROM sizes)
SELECT *, n_nonzero / nullif(n_rows * n_columns, 0) AS density FROM shapes"""

NEW_PRODUCT_AUDIENCE = f"""WITH {_MODEL},
unsold AS (
    SELECT product_id, arg_min_null(description, listing_id) AS description
    FROM merchant_listings ANTI JOIN catalog USING (product_id)
    WHERE product_id IS NOT NULL GROUP BY product_id),
{terms_cte("unsold_terms", "unsold")},
{tfidf_cte("unsold_vectors", "unsold_terms")},
scores AS (
    SELECT product_id, customer_id, sum(profiles.weight * unsold_vectors.weight) AS score
    FROM unsold_vectors JOIN profiles USING (term) GROUP BY ALL)
SELECT product_id,
       row_number() OVER (PARTITION BY product_id ORDER BY round(score, 6) DESC, customer_id)::INT
           AS rank,
       customer_id, score
FROM scores QUALIFY rank <= 10"""
