"""Update token counts incrementally as a document is edited, without re-encoding all of it.

A document is split into short segments of whole pre-tokens. A segment tree stores the character and
token counts of every subtree, so its root holds the document totals. An edit uses the character counts
to locate the affected segments, re-encodes only those, and updates their ancestors.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from basketlens.llm.encoding import Encoder, read_tokenizer
from basketlens.llm.texts import (
    MEGABYTE,
    split_at_offsets,
    map_batches,
    parent_indices,
    broadcast_model,
    text_batches,
    utf8_bytes,
    valid_text,
)

EDITS_SCHEMA = "array<struct<start: bigint, length: bigint, text: string>>"
TREE_SCHEMA = "struct<chars: array<int>, tokens: array<int>>"

_RESULT_SCHEMA = f"doc_id bigint, text string, tree {TREE_SCHEMA}, n_tokens_before bigint, chars_encoded bigint"

# A segment boundary stays valid as long as the segment's leading space and the next character are unchanged.
_CONTEXT = 2

Segments = tuple[list[int], list[int]]


class SegmentTree:
    """Character and token sums in heap order. Node 1 is the root; the second half holds the leaf segments."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def over(cls, segments: Segments) -> SegmentTree:
        """Build a tree from per-segment character and token counts."""
        n_leaves = 1 << max(len(segments[0]) - 1, 0).bit_length()
        tree = cls(
            *(
                [0] * n_leaves + leaves + [0] * (n_leaves - len(leaves))
                for leaves in segments
            )
        )
        tree._sum_above(n_leaves, 2 * n_leaves - 1)
        return tree

    def locate(self, position: int) -> tuple[int, int]:
        """Return the leaf containing the character at ``position`` (or the nearest leaf) and its start offset."""
        node, start, chars = 1, 0, self.chars
        position = min(position, chars[1] - 1)
        while 2 * node < len(chars):
            node *= 2
            if position >= start + chars[node]:
                start, node = start + chars[node], node + 1
        return node, start

    def replace(self, first: int, last: int, segments: Segments) -> SegmentTree:
        """Replace leaves ``first`` through ``last`` with ``segments``; return the tree, rebuilt if they do not fit."""
        n_unused = last + 1 - first - len(segments[0])
        sums = zip((self.chars, self.tokens), segments)
        if n_unused < 0:
            n_leaves = len(self.chars) // 2
            spliced = [old[n_leaves:first] + new + old[last + 1 :] for old, new in sums]
            return self.over(tuple([n for n in leaves if n] for leaves in spliced))
        for old, new in sums:
            old[first : last + 1] = new + [0] * n_unused
        self._sum_above(first, last)
        return self

    def _sum_above(self, first: int, last: int) -> None:
        while first > 1:
            first, last = first // 2, last // 2
            for sums in (self.chars, self.tokens):
                children = sums[2 * first : 2 * last + 2]
                sums[first : last + 1] = [
                    a + b for a, b in zip(children[::2], children[1::2])
                ]


@dataclass
class _Document:
    text: str
    tree: SegmentTree
    edits: list[dict]
    chars_encoded: int = 0

    def edit(
        self, start: int | None, length: int | None, text: str | None
    ) -> tuple[int, int, str]:
        """Apply an edit to the text. Return the first and last affected leaves and the new text of that range."""
        start = min(max(start or 0, 0), len(self.text))
        end = min(start + max(length or 0, 0), len(self.text))
        first_leaf, region_start = self.tree.locate(max(start - _CONTEXT, 0))
        last_leaf, last_leaf_start = self.tree.locate(max(end - 1, 0))
        region_end = last_leaf_start + self.tree.chars[last_leaf]
        region = (
            self.text[region_start:start] + (text or "") + self.text[end:region_end]
        )
        self.text = self.text[:region_start] + region + self.text[region_end:]
        self.chars_encoded += len(region)
        return first_leaf, last_leaf, region


def count_tokens(
    docs: DataFrame,
    edits: Column | None = None,
    tree: Column | None = None,
    tokenizer: str | None = None,
    segment_words: int = 16,
) -> DataFrame:
    """Count the tokens in each row of ``docs(doc_id, text)`` after applying its ``edits``.

    Rows with null or duplicate ids are counted like any others. An empty or null text has no tokens.

    Args:
        edits: an array of type ``EDITS_SCHEMA``, applied in order. Each replaces ``length`` code points at
            the zero-based ``start`` with ``text``. Out-of-range positions are clamped to the text, null
            fields default to 0 or the empty string, and a null edit or array is a no-op.
        tree: the tree returned by an earlier call for the same text and tokenizer. A text is fully encoded
            only if its tree is null, contains nulls, is truncated or does not match the text length.
        tokenizer: the path passed to ``read_tokenizer``.
        segment_words: the target words per segment; a segment may have up to twice as many.

    Returns ``doc_id``, the edited ``text`` and its ``tree``, the counts before and after the edits
    (``n_tokens_before``, ``n_tokens``), and ``chars_encoded``, the number of characters re-encoded for the edits.
    """
    if segment_words < 1:
        raise ValueError(f"segment_words must be positive, got {segment_words}")
    get_encoder = broadcast_model(docs.sparkSession, read_tokenizer(tokenizer), Encoder)
    schema = to_arrow_schema(DataType.fromDDL(_RESULT_SCHEMA))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches, 2 * MEGABYTE):
            documents = _load_documents(batch, texts, get_encoder(), segment_words)
            n_tokens_before = [doc.tree.tokens[1] for doc in documents]
            _apply_edits(documents, get_encoder(), segment_words)
            edited_texts, trees = [doc.text for doc in documents], [
                vars(doc.tree) for doc in documents
            ]
            chars_encoded = [doc.chars_encoded for doc in documents]
            yield pa.record_batch(
                [batch["doc_id"], edited_texts, trees, n_tokens_before, chars_encoded],
                schema=schema,
            )

    input_df = docs.select(
        col("doc_id").cast("long"),
        valid_text(),
        lit(edits).cast(EDITS_SCHEMA).alias("edits"),
        lit(tree).cast(TREE_SCHEMA).alias("tree"),
    )
    return map_batches(input_df, process_batches, _RESULT_SCHEMA).withColumn(
        "n_tokens", col("tree.tokens")[1].cast("long")
    )


def _encode_segments(
    texts: pa.Array, encoder: Encoder, segment_words: int
) -> list[Segments]:
    """Encode texts and split each into segments, merging any remaining words into its last segment."""
    words = encoder.encode(texts)
    text_indices = parent_indices(words.text_bounds)
    word_positions = np.arange(len(text_indices)) - words.text_bounds[text_indices]
    n_remaining = np.diff(words.text_bounds)[text_indices] - word_positions
    is_segment_start = (word_positions == 0) | (word_positions % segment_words == 0) & (
        n_remaining >= segment_words
    )
    segment_offsets = np.append(np.flatnonzero(is_segment_start), len(text_indices))
    chars = pc.utf8_length(
        split_at_offsets(
            utf8_bytes(texts)[0], words.byte_bounds[segment_offsets], pa.string()
        )
    )
    chars, tokens = (
        chars.to_numpy().tolist(),
        np.diff(words.token_bounds[segment_offsets]).tolist(),
    )
    text_offsets = np.searchsorted(segment_offsets, words.text_bounds).tolist()
    return [(chars[a:b], tokens[a:b]) for a, b in itertools.pairwise(text_offsets)]


def _is_valid_tree(
    text: str, chars: list[int | None] | None, tokens: list[int | None] | None
) -> bool:
    """Return whether the stored sums form a complete tree whose character count matches ``text``."""
    if not chars or not tokens or None in chars or None in tokens:
        return False
    return (
        len(chars) == len(tokens) > 1
        and len(chars).bit_count() == 1
        and chars[1] == len(text)
    )


def _load_documents(
    batch: pa.RecordBatch, texts: pa.Array, encoder: Encoder, segment_words: int
) -> list[_Document]:
    """Load a batch's documents, reusing stored trees and rebuilding any that are missing or invalid."""
    strings = texts.to_pylist()
    stored_trees = batch["tree"].to_pylist()
    needs_rebuild = [
        not (tree and _is_valid_tree(text, **tree))
        for text, tree in zip(strings, stored_trees)
    ]
    rebuilt_trees = map(
        SegmentTree.over,
        _encode_segments(texts.filter(needs_rebuild), encoder, segment_words),
    )
    return [
        _Document(
            text,
            next(rebuilt_trees) if rebuild else SegmentTree(**tree),
            [edit for edit in edits or () if edit],
        )
        for text, tree, rebuild, edits in zip(
            strings, stored_trees, needs_rebuild, batch["edits"].to_pylist()
        )
    ]


def _apply_edits(
    documents: Sequence[_Document], encoder: Encoder, segment_words: int
) -> None:
    """Apply edits in rounds of one per document, encoding each round's edited regions as a single batch."""
    for edit_index in itertools.count():
        documents = [doc for doc in documents if edit_index < len(doc.edits)]
        if not documents:
            return
        first_leaves, last_leaves, regions = zip(
            *(doc.edit(**doc.edits[edit_index]) for doc in documents)
        )
        encoded = _encode_segments(
            pa.array(regions, pa.string()), encoder, segment_words
        )
        for doc, first_leaf, last_leaf, segments in zip(
            documents, first_leaves, last_leaves, encoded
        ):
            doc.tree = doc.tree.replace(first_leaf, last_leaf, segments)
