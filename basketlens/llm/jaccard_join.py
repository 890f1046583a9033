"""An exact Jaccard self-join on word shingles, using prefix filtering under several global token orderings.

If two sets meet the threshold, their short prefixes share a token under any global token ordering. Each
ordering is therefore a filter with no false negatives, and only pairs that pass all of them are verified
(Rong et al., 2013). The orderings put rare tokens first, using progressively coarser frequency buckets
and a different hash to break ties within a bucket.

1. Count each document's private shingles (found in no other document), and prune the documents whose
   prefixes would contain nothing else.
2. Deduplicate the remaining documents by shingle set.
3. Assign each set to a block (the ``family`` column) by its most frequent prefix token, which groups near
   duplicates. Two blocks are compared only if they share a prefix token under every ordering.
4. Compare blocks in tiles, applying the filters to each pair. Set pairs are never materialized as rows.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from basketlens.functions.draws import assign_shard
from basketlens.llm.components import connected_components
from basketlens.llm.expressions import int_div
from basketlens.llm.scratch import (
    reduce_partitions,
    materialize_stage,
    materialize_narrow_stage,
)
from basketlens.llm.set_tiles import compare_in_tiles, load
from basketlens.llm.shingles import count_private_shingles, shingle_sets
from basketlens.operators.sets import union_all
from basketlens.operators.skew import salted_join

# A token's sort key holds its frequency bucket in this many high bits, followed by a hash.
_CLASS_BITS = 7


def jaccard_join(
    docs: DataFrame,
    n_words: int = 5,
    threshold: float = 0.8,
    n_orders: int = 3,
    count_links: bool = True,
    tile_load: int = 1 << 18,
) -> DataFrame:
    """Assign each row of ``docs(doc_id, text)`` to a cluster of near duplicates.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. A document's set holds its distinct
    shingles of ``n_words`` words, or all its words as one shingle if it has fewer. Two documents are linked
    if their Jaccard similarity is at least ``threshold``; null and blank texts are never linked.
    Shingles are compared by 64-bit hashes. Repeated rows count as ordinary duplicates. Rows with a null id
    are dropped, as null cannot identify a cluster. The result does not depend on ``n_orders`` or ``tile_load``.

    Counting links compares every pair in a near-duplicate group, spread over tiles. Without ``count_links``,
    sets already known to be connected are not compared, so such a group takes roughly linear time.

    Returns ``doc_id, n_shingles``, the smallest id in the connected component as ``component_id``, and with
    ``count_links`` the number of other rows linked to the row, as ``n_links``.
    """
    if n_words < 1 or n_orders < 1 or not 0 < threshold <= 1:
        raise ValueError(
            f"need n_words, n_orders >= 1 and 0 < threshold <= 1: {n_words, n_orders, threshold}"
        )
    min_jaccard = Fraction(threshold).limit_denominator(1_000_000)
    valid_docs = docs.select(col("doc_id").cast("long"), "text").filter(
        col("doc_id").isNotNull()
    )
    shingle_stats = materialize_narrow_stage(
        count_private_shingles(valid_docs, n_words), "census"
    )

    is_candidate = (col("size") > 0) & (
        col("size") - col("n_private") >= _min_overlap(min_jaccard)
    )
    groups = shingle_stats.filter(is_candidate).groupBy("digest", "size")
    groups = groups.agg(F.min("doc_id").alias("first_id"), count("*").alias("n_docs"))
    groups = materialize_stage(
        reduce_partitions(groups).withColumn("set_id", monotonically_increasing_id()),
        "equal-sets",
    )

    sets = _with_prefixes(
        _tokenize_groups(groups, valid_docs, n_words), min_jaccard, n_orders
    )
    assignments = _build_comparison_groups(sets, min_jaccard, n_orders)
    if count_links:
        links = materialize_narrow_stage(
            compare_in_tiles(assignments, sets, min_jaccard, tile_load), "links"
        )
    else:
        links = _find_spanning_links(assignments, sets, min_jaccard, tile_load)

    result = salted_join(
        shingle_stats,
        _assign_components(groups, links),
        ["digest"],
        "n_docs",
        "doc_id",
        "left",
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )
    return result if count_links else result.drop("n_links")


def _min_overlap(min_jaccard: Fraction) -> Column:
    """Return the minimum number of tokens a set of ``size`` must share with another to meet the threshold."""
    return int_div(
        col("size") * min_jaccard.numerator + min_jaccard.denominator - 1,
        min_jaccard.denominator,
    )


def _tokenize_groups(groups: DataFrame, docs: DataFrame, n_words: int) -> DataFrame:
    """Tokenize the first document of each group and return ``set_id, size, n_docs, tokens``."""
    first_docs = docs.join(
        groups.select(col("first_id").alias("doc_id")), "doc_id", "left_semi"
    )
    sets = (
        shingle_sets(first_docs, n_words)
        .join(groups, "digest")
        .dropDuplicates(["digest"])
    )
    return materialize_stage(sets.select("set_id", "size", "n_docs", "tokens"), "sets")


def _with_prefixes(sets: DataFrame, min_jaccard: Fraction, n_orders: int) -> DataFrame:
    """Return the sets that share enough tokens to be linked, with their shared ``tokens`` and ``prefixes``.

    A token unique to one set sorts first in every ordering and matches nothing, so it only shortens the prefix.
    """
    set_tokens = sets.select(
        "set_id", "size", "n_docs", explode("tokens").alias("token")
    )
    token_counts = set_tokens.groupBy("token").agg(count("*").alias("n_sets"))
    token_counts = materialize_stage(
        token_counts.filter(col("n_sets") > 1), "shared-tokens"
    )
    shared_tokens = salted_join(
        set_tokens, token_counts, ["token"], "n_sets", "set_id"
    ).groupBy("set_id", "size", "n_docs")
    shared_tokens = shared_tokens.agg(
        collect_list(struct("token", "n_sets")).alias("shared")
    )
    prefix_length = (size("shared") - _min_overlap(min_jaccard) + 1).cast("int")

    def build_prefix(order: int) -> Column:
        def sort_key(entry: Column) -> Column:
            frequency_bucket = int_div(length(F.bin(entry["n_sets"])), order + 1)
            token_hash = shiftrightunsigned(
                xxhash64(entry["token"], lit(order)), _CLASS_BITS
            )
            return shiftleft(frequency_bucket, 64 - _CLASS_BITS).bitwiseOR(token_hash)

        return F.slice(sort_array(transform("shared", sort_key)), 1, prefix_length)

    prefixed = shared_tokens.filter(prefix_length > 0).select(
        *("set_id", "size", "n_docs"),
        col("shared.token").alias("tokens"),
        array(*map(build_prefix, range(n_orders))).alias("prefixes"),
    )
    return materialize_stage(prefixed, "prefixes")


def _assign_blocks(sets: DataFrame) -> DataFrame:
    """Assign a block to each set that shares a prefix token under the first ordering.

    Returns ``set_id, size, family, family_load``; the last two are the block's id and total load.
    """
    postings = sets.select("set_id", "size", explode(col("prefixes")[0]).alias("key"))
    key_stats = postings.groupBy("key").agg(
        count("*").alias("n_sets"), F.min("set_id").alias("leader")
    )
    key_stats = materialize_narrow_stage(
        key_stats.filter(col("n_sets") > 1), "posting-lists"
    )
    members = salted_join(postings, key_stats, ["key"], "n_sets", "set_id").groupBy(
        "set_id", "size"
    )
    members = materialize_narrow_stage(
        members.agg(F.max(struct("n_sets", "leader"))["leader"].alias("family")),
        "members",
    )
    blocks = members.groupBy("family").agg(
        count("*").alias("n_members"), F.sum(load()).alias("family_load")
    )
    members_with_load = salted_join(
        members,
        materialize_narrow_stage(blocks, "families"),
        ["family"],
        "n_members",
        "set_id",
    )
    return materialize_narrow_stage(
        members_with_load.drop("n_members"), "weighed-members"
    )


def _candidate_block_pairs(
    sets: DataFrame, members: DataFrame, min_jaccard: Fraction, n_orders: int
) -> DataFrame:
    """Find pairs of a block (``family``) and a larger block (``host``) that pass every ordering's prefix filter.

    Also applies a positional filter: the overlap of two sets is at most the number of tokens in either set
    from their first shared token onward. This bounds the size of a match found through that token (``reach``).
    """
    prefix_keys = sets.select(
        "set_id", size("tokens").alias("n_shared"), "prefixes"
    ).join(members, "set_id")
    prefix_keys = prefix_keys.select(
        "*", posexplode("prefixes").alias("order", "prefix")
    )
    prefix_keys = prefix_keys.select("*", posexplode("prefix").alias("place", "key"))
    max_overlap = (col("n_shared") - col("place")).cast("long")
    max_size = int_div(
        max_overlap * (min_jaccard.numerator + min_jaccard.denominator),
        min_jaccard.numerator,
    ) - col("size")
    postings = prefix_keys.groupBy("order", "key", "family_load", "family")
    postings = materialize_narrow_stage(
        postings.agg(F.min("size").alias("size"), F.max(max_size).alias("reach")),
        "postings",
    )

    left, right = (
        postings.select("order", "key", struct("*").alias(side))
        for side in ("own", "host")
    )
    candidates = left.join(right, ["order", "key"]).filter(
        "(own.family_load, own.family) < (host.family_load, host.family)"
        " and own.size <= host.reach and host.size <= own.reach"
    )
    pairs = candidates.selectExpr(
        "own.family", "host.family as host", "host.family_load as host_load", "order"
    )
    matched_orders = pairs.groupBy("family", "host", "host_load").agg(
        collect_set("order").alias("orders")
    )
    return matched_orders.filter(size("orders") == n_orders).drop("orders")


def _build_comparison_groups(
    sets: DataFrame, min_jaccard: Fraction, n_orders: int
) -> DataFrame:
    """Assign sets to one comparison group (``meeting``) per block.

    The block's members are on both the probe side (``asking``) and the build side. Members of the
    smaller blocks paired with it are on the probe side only, flagged as ``guest``.
    """
    members = _assign_blocks(sets)
    paired_members = members.join(
        _candidate_block_pairs(sets, members, min_jaccard, n_orders), "family"
    )
    both_sides = explode(array(lit(True), lit(False)))
    within_block = members.select(
        "family", "family_load", "set_id", "size", both_sides, lit(False)
    )
    cross_block = paired_members.select(
        "host", "host_load", "set_id", "size", lit(True), lit(True)
    )
    assignments = within_block.union(cross_block).toDF(
        "meeting", "host_load", "set_id", "size", "asking", "guest"
    )
    return materialize_narrow_stage(assignments, "seats")


def _find_spanning_links(
    assignments: DataFrame, sets: DataFrame, min_jaccard: Fraction, tile_load: int
) -> DataFrame:
    """Find a subset of the links that yields the same connected components as all links.

    Every probe set is first compared with a tile-sized sample of the block. The sets then connected to
    the most common root form the block's core, and pairs within the core are skipped.
    """
    is_probe = col("asking")
    n_shards = ceil(col("host_load") / tile_load)
    in_sample = assign_shard(n_shards, "set_id") == 0
    sample_links = materialize_narrow_stage(
        compare_in_tiles(
            assignments.filter(is_probe | in_sample), sets, min_jaccard, tile_load
        ),
        "panel-links",
    )
    pending = assignments.filter((n_shards > 1) & (is_probe | ~in_sample))
    if pending.isEmpty():
        return sample_links

    root_counts = sample_links.groupBy("meeting", "root").agg(
        count("*").alias("n_sets")
    )
    top_roots = root_counts.groupBy("meeting").agg(
        F.max(struct("n_sets", "root")).alias("top")
    )
    top_roots = materialize_narrow_stage(
        top_roots.select("meeting", "top.*"), "centres"
    )
    core = salted_join(
        sample_links, top_roots, ["meeting", "root"], "n_sets", "set_id", "left_semi"
    )
    core = core.select("meeting", "set_id", lit(True).alias("in_core")).distinct()

    pending = materialize_narrow_stage(
        pending.join(core, ["meeting", "set_id"], "left"), "open-seats"
    )
    is_non_core = col("in_core").isNull()
    # Non-core sets probe all sets; core sets probe only the non-core sets, in a separate comparison group.
    core_groups = pending.filter(is_probe != is_non_core).withColumn(
        "meeting", bitwise_not("meeting")
    )
    remaining = union_all(pending.filter(is_non_core | ~is_probe), core_groups).select(
        assignments.columns
    )
    return union_all(
        sample_links,
        materialize_narrow_stage(
            compare_in_tiles(remaining, sets, min_jaccard, tile_load), "links"
        ),
    )


def _assign_components(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``digest, n_docs, component_id, n_links`` for each group of identical sets."""
    roots = connected_components(links.select(col("set_id").alias("node"), "root"))
    link_counts = links.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    with_roots = groups.join(
        roots.withColumnRenamed("node", "set_id"), "set_id", "left"
    ).join(link_counts, "set_id", "left")
    with_roots = with_roots.select(
        *("digest", "first_id", "n_docs"),
        coalesce("root", "set_id").alias("root"),
        (coalesce("n_links", lit(0)) + col("n_docs") - 1).alias("n_links"),
    )
    with_roots = materialize_narrow_stage(with_roots, "rooted-sets")
    components = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id"), count("*").alias("n_sets")
    )
    with_components = salted_join(
        with_roots,
        materialize_narrow_stage(components, "classes"),
        ["root"],
        "n_sets",
        "digest",
    )
    return materialize_narrow_stage(
        with_components.select("digest", "n_docs", "component_id", "n_links"),
        "classed-sets",
    )
