"""DuckDB reference implementations of the text queries that can be expressed in SQL."""

EXACT_DUPLICATES = r"""
with tidy as (
    select doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') as text from documents
)
select doc_id, min(doc_id) over copies as keep_id, count(*) over copies as group_size,
       doc_id = min(doc_id) over copies as kept, sha256(text) as text_sha256
from tidy window copies as (partition by text)
"""

NEAR_DUPLICATES = r"""
with recursive worded as (
    select doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') as words
    from documents
), placed as (
    select doc_id, len(words) as n_words, unnest(words) as word, unnest(range(len(words))) as place from worded
), shingles as materialized (
    select distinct doc_id, concat_ws(' ', word, lead(word, 1) over along, lead(word, 2) over along) as shingle
    from placed window along as (partition by doc_id order by place)
    qualify place <= greatest(n_words - 3, 0)
), sizes as materialized (
    select doc_id, count(shingle) as n from documents left join shingles using (doc_id) group by doc_id
), common as (
    select a.doc_id as a, b.doc_id as b, count(*) as n
    from shingles a join shingles b on a.shingle = b.shingle and a.doc_id <> b.doc_id group by all
), links as materialized (
    select a, b from common join sizes x on x.doc_id = a join sizes y on y.doc_id = b
    where 100 * common.n >= 90 * (x.n + y.n - common.n)
), reached(doc_id, other) as (
    select doc_id, doc_id from documents union select doc_id, b from reached join links on a = other
)
select doc_id, n as n_shingles, min(other) as component_id, (select count(*) from links where a = doc_id) as n_links
from sizes join reached using (doc_id) group by doc_id, n
"""
