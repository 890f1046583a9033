"""Corpus pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents`` and
``labels`` tables, and processes the full output of the previous stage. All stages except the last return
rows of ``docs`` with every input column preserved, regardless of its name.

``doc_id`` is the document key. Stages that filter by id keep one row per id (the first in sort order) if
any row with that id is selected, and drop rows with a null id. Null text is treated as an empty string,
and every stage accepts an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, struct, to_json

from basketlens.llm.exact_dedup import exact_dedup
from basketlens.llm.jaccard_join import jaccard_join
from basketlens.llm.mixing import mix_sources
from basketlens.llm.packing import pack_documents
from basketlens.llm.queries import read_corpus_table
from basketlens.llm.scratch import materialize_stage, materialize_narrow_stage
from basketlens.llm.toxicity import fit_toxicity, score_toxicity
from basketlens.operators.ordering import top_per_group


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged by a toxicity model trained on the labelled corpus in ``sf_dir``."""
    model = fit_toxicity(
        read_corpus_table(spark, sf_dir), read_corpus_table(spark, sf_dir, "labels")
    )
    scored = score_toxicity(
        _nest_extra_columns(docs), model, keep=["doc_id", "text", "others"]
    )
    return _unnest_extra_columns(scored.filter(~col("toxic")), docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by whitespace-normalized text, keeping the smallest id."""
    return _unnest_extra_columns(
        _join_decisions(docs, exact_dedup(docs).filter("kept").select("doc_id")), docs
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    clusters = jaccard_join(docs, n_words=5, threshold=0.8, count_links=False)
    return _unnest_extra_columns(
        _join_decisions(
            docs, clusters.filter("doc_id = component_id").select("doc_id")
        ),
        docs,
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents whose start is selected by temperature-based source mixing, ordered by mix position."""
    start_positions = (
        mix_sources(docs).filter("selected and start = 0").select("doc_id", "position")
    )
    return _unnest_extra_columns(
        _join_decisions(docs, start_positions).orderBy("position"), docs
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, returning each chunk's token ``ids``, checksum and position."""
    return pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_duplicates", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_stage(stage(spark, docs, sf_dir), name)
    return docs


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _nest_extra_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, nesting all non-text columns in ``others`` to avoid name collisions."""
    extra_columns = [_quote_identifier(name) for name in docs.columns if name != "text"]
    return docs.select("doc_id", "text", struct(*extra_columns).alias("others"))


def _unnest_extra_columns(nested_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Flatten ``nested_df`` back to the original columns of ``docs``."""
    return nested_df.select(
        *(
            name if name == "text" else f"others.{_quote_identifier(name)}"
            for name in docs.columns
        )
    )


def _join_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Nest the extra columns of ``docs`` and inner join ``decisions`` on ``doc_id``, keeping one row per id."""
    sort_columns = [*decisions.columns, "text", to_json("others")]
    joined = _nest_extra_columns(docs).join(
        materialize_narrow_stage(decisions, "decisions").hint("shuffle_hash"), "doc_id"
    )
    return top_per_group(joined, ["doc_id"], sort_columns, 1)
