"""Document fingerprints as invertible Bloom lookup tables of paragraphs, using only built-in functions.

Each paragraph's digest is added to one cell in each of the table's three rows. A cell stores a count, the
XOR of its digests and the XOR of their checksums. Subtracting two tables cancels the shared paragraphs,
however many there are. The difference is decoded by peeling: a pure cell (one with a single digest) yields
its digest, and removing that digest exposes more pure cells, until the table is empty. If peeling stalls,
the difference exceeds the table's capacity, and both versions are re-encoded into a wider table.

All work happens within a DataFrame row, so there is no shuffle. Only non-empty cells are stored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    conv,
    flatten,
    ifnull,
    lit,
    lpad,
    pmod,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    try_divide,
    when,
    xxhash64,
)

from basketlens.llm.expressions import bind, merge_by_key

# A paragraph is a non-blank line. Long lines are split into 200-character chunks, so that the
# weight of a change is roughly proportional to the amount of text it affects.
PARAGRAPH_PATTERN = r"\S[^\r\n]{0,199}"

# Cells per row of a stored fingerprint: enough for about 30 differing paragraphs.
WIDTH = 16

_N_HASHES = 3
_GROWTH_FACTOR = 4
_MAX_RETRIES = 13
_PEELING_STEPS = 24
_PEELED_SCHEMA = "array<struct<key: bigint, count: int>>"


def paragraph_digests(text: Column, pattern: str = PARAGRAPH_PATTERN) -> Column:
    """Return the distinct 64-bit digests of a text's paragraphs, or an empty array for null or blank text."""
    paragraphs = regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)
    return array_distinct(transform(paragraphs, lambda p: xxhash64(p)))


def fingerprint(text: Column, pattern: str = PARAGRAPH_PATTERN) -> Column:
    """Serialize a text's distinct paragraph count and non-empty cells to a string of under 2,000 characters.

    Paragraph order and duplicate paragraphs are ignored. Null, empty and blank texts return ``"0"``.
    """

    def serialize_cell(cell: Column) -> Column:
        checksum = cell["check"].cast("long").bitwiseAND(0xFFFFFFFF)
        fields = ((cell["cell"], 2), (cell["key"], 16), (checksum, 8))
        return concat(
            *(lpad(F.hex(value), n, "0") for value, n in fields), F.hex(cell["count"])
        )

    def encode_digests(digests: Column) -> Column:
        cells = _sum_cells(_hash_to_cells(_to_signed_counts(digests, 1), lit(WIDTH)))
        return concat_ws(
            "-", size(digests).cast("string"), transform(cells, serialize_cell)
        )

    return bind(paragraph_digests(text, pattern), encode_digests)


def diff_fingerprints(
    old: Column,
    new: Column,
    texts: tuple[Column, Column] | None = None,
    pattern: str = PARAGRAPH_PATTERN,
) -> Column:
    """Compute the difference between fingerprints ``old`` and ``new``, treating null as an empty text.

    The two ``texts`` are read only for rows where the difference is too large to decode from the fingerprints.

    Returns a struct of:
        removed, added: the sorted digests of the paragraphs found only in ``old`` or only in ``new``.
        complete: whether the difference was fully decoded. False for a large difference without ``texts``.
        width: the cells per row of the last table that was tried.
        likeness: the Jaccard similarity of the paragraph sets; 1 for two empty texts, null if incomplete.
    """

    def retry_decode(attempt: Column, width: Column) -> Column:
        old_keys, new_keys = (paragraph_digests(text, pattern) for text in texts)
        cells = _sum_cells(
            _hash_to_cells(
                concat(_to_signed_counts(old_keys, 1), _to_signed_counts(new_keys, -1)),
                width,
            )
        )
        return when(attempt["complete"], attempt).otherwise(_peel(cells, width))

    def build_diff(attempt: Column) -> Column:
        removed, added = (
            F.filter(attempt["peeled"], lambda p: p["count"] == sign)["key"]
            for sign in (1, -1)
        )
        n_old = coalesce(substring_index(old, "-", 1).cast("int"), lit(0))
        similarity = ifnull(
            try_divide(n_old - size(removed), n_old + size(added)), lit(1.0)
        )
        return struct(
            sort_array(removed).alias("removed"),
            sort_array(added).alias("added"),
            attempt["complete"].alias("complete"),
            attempt["width"].alias("width"),
            when(attempt["complete"], similarity).alias("likeness"),
        )

    decoded = _peel(
        _sum_cells(concat(_parse_cells(old, 1), _parse_cells(new, -1))), lit(WIDTH)
    )
    if texts is not None:
        decoded = aggregate(
            lit([WIDTH * _GROWTH_FACTOR**n for n in range(1, _MAX_RETRIES + 1)]),
            decoded,
            retry_decode,
        )
    return bind(decoded, build_diff)


def _make_cell(index: Column, count: Column, key: Column, checksum: Column) -> Column:
    return struct(
        index.alias("cell"),
        count.alias("count"),
        key.alias("key"),
        checksum.alias("check"),
    )


def _to_signed_counts(keys: Column, sign: int) -> Column:
    return transform(
        keys, lambda key: struct(key.alias("key"), lit(sign).alias("count"))
    )


def _hash_to_cells(items: Column, width: Column, sign: int = 1) -> Column:
    """Map each ``(key, count)`` to its cell updates. The hash includes the width, so resizing rehashes the keys."""

    def hash_item(item: Column) -> Column:
        key = item["key"]
        indices = (
            row * width + pmod(xxhash64(key, width + row), width)
            for row in range(_N_HASHES)
        )
        return array(
            *(
                _make_cell(index, item["count"] * sign, key, F.hash(key))
                for index in indices
            )
        )

    width = width.cast("long")
    return flatten(transform(items, hash_item))


def _sum_cells(cells: Column) -> Column:
    """Aggregate the entries of each cell and drop the cells that cancel to zero."""

    def add_cells(a: Column, b: Column) -> Column:
        key = a["key"].bitwiseXOR(b["key"])
        checksum = a["check"].bitwiseXOR(b["check"])
        return _make_cell(a["cell"], a["count"] + b["count"], key, checksum)

    totals = merge_by_key(cells, lambda cell: cell["cell"], add_cells)
    return F.filter(
        totals,
        lambda cell: (cell["count"] != 0) | (cell["key"] != 0) | (cell["check"] != 0),
    )


def _parse_cells(serialized: Column, sign: int) -> Column:
    def parse_cell(cell_hex: Column) -> Column:
        def parse_field(start: int, n_digits: int) -> Column:
            return conv(substring(cell_hex, start, n_digits), 16, -10).cast("long")

        checksum = shiftright(shiftleft(parse_field(19, 8), 32), 32).cast("int")
        return _make_cell(
            parse_field(1, 2),
            parse_field(27, 8).cast("int") * sign,
            parse_field(3, 16),
            checksum,
        )

    return transform(
        F.filter(split(coalesce(serialized, lit("0")), "-"), lambda _, i: i > 0),
        parse_cell,
    )


def _peel(cells: Column, width: Column) -> Column:
    """Decode a table by repeatedly removing the keys of pure cells; return ``struct<peeled, complete, width>``."""

    def make_state(remaining: Column, peeled: Column, made_progress: Column) -> Column:
        return struct(
            remaining.alias("left"),
            peeled.alias("peeled"),
            made_progress.alias("moving"),
        )

    def peel_step(state: Column, _: Column) -> Column:
        def remove_keys(pure_keys: Column) -> Column:
            remaining = _sum_cells(
                concat(state["left"], _hash_to_cells(pure_keys, width, -1))
            )
            return make_state(
                remaining, concat(state["peeled"], pure_keys), size(pure_keys) > 0
            )

        def find_pure_keys(sign: int) -> Column:
            pure_cells = F.filter(
                state["left"],
                lambda c: (c["count"] == sign) & (c["check"] == F.hash(c["key"])),
            )
            # Deduplicate the bare keys: array_distinct hashes numbers but compares structs pairwise.
            return _to_signed_counts(array_distinct(pure_cells["key"]), sign)

        return when(
            state["moving"],
            bind(concat(find_pure_keys(1), find_pure_keys(-1)), remove_keys),
        ).otherwise(state)

    def finalize(final_state: Column) -> Column:
        is_complete = size(final_state["left"]) == 0
        return struct(
            final_state["peeled"].alias("peeled"),
            is_complete.alias("complete"),
            width.alias("width"),
        )

    initial_state = make_state(cells, array().cast(_PEELED_SCHEMA), lit(True))
    return aggregate(
        array_repeat(lit(0), _PEELING_STEPS), initial_state, peel_step, finalize
    )
