"""Model settings, which affect results, and size limits, which only affect how work is partitioned."""

from __future__ import annotations

from dataclasses import dataclass, field, fields

from pyspark.sql import SparkSession

DEFAULT_SEED = 42

# Use as extra stop words to give colour variants of a product similar text features.
COLOUR_WORDS = (
    "white",
    "black",
    "blue",
    "red",
    "green",
    "yellow",
    "orange",
    "purple",
    "indigo",
)


@dataclass(frozen=True)
class TextSettings:
    """Settings for vectorizing descriptions. ``min_df`` and ``max_df`` are fractions of the catalog."""

    ngram_range: tuple[int, int] = (1, 2)
    min_df: float = 0.0003
    max_df: float = 0.5
    max_features: int | None = None
    lowercase: bool = True
    extra_stop_words: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if not 1 <= self.ngram_range[0] <= self.ngram_range[1]:
            raise ValueError(
                f"ngram_range must rise from at least 1, got {self.ngram_range}"
            )
        if not 0 <= self.min_df <= self.max_df <= 1:
            raise ValueError(
                f"need 0 <= min_df <= max_df <= 1, got {self.min_df}, {self.max_df}"
            )


@dataclass(frozen=True)
class ModelSettings:
    """Recommender settings. Customers with fewer than ``cold_threshold`` lines are treated as cold-start."""

    n_factors: int = 25
    cold_threshold: int = 5
    text: TextSettings = field(default_factory=TextSettings)

    def __post_init__(self) -> None:
        if self.n_factors < 1:
            raise ValueError(f"n_factors must be positive, got {self.n_factors}")


@dataclass(frozen=True)
class SearchSettings:
    """Approximate nearest neighbour search settings.

    Attributes:
        recall: target recall relative to exact search.
        calibration_queries: number of hash-sampled queries run with exact search to calibrate how many cells
            to probe for the target recall. The recall error shrinks with the square root of this number.
    """

    recall: float = 0.97
    calibration_queries: int = 300

    def __post_init__(self) -> None:
        if not 0 < self.recall <= 1 or self.calibration_queries < 1:
            raise ValueError(
                f"need 0 < recall <= 1 and at least one calibration query: {self}"
            )


@dataclass(frozen=True)
class Limits:
    """Size limits for a single task or broadcast. They do not affect the results of exact queries.

    Each can be set on the session as ``spark.basketlens.<name>``.

    Attributes:
        band_width: maximum number of products whose dense factors one task holds. A catalog that fits
            in one band is broadcast; a larger one is partitioned into bands and joined.
        block_width: side length of a dense product-by-product matrix block.
        broadcast_bytes: maximum measured size of a table that is broadcast or collected.
        group_rows: maximum vectors per Arrow group; larger groups are split.
        group_cells: maximum sparse entries per Arrow group; larger groups are split.
        fan_in: maximum partial results that one task merges, and blocks of a row that it pairs with others.
        store_buckets: number of buckets per store table; micro-batches read and compact whole buckets.
            A table's bucket count is fixed when it is first written.
        plain_cells: maximum cells in a CSV matrix written as plain text; larger ones are compressed.
        unsifted_bytes: maximum input size deduplicated with a full shuffle; larger input is prefiltered by hash.
    """

    band_width: int = 131_072
    block_width: int = 1024
    broadcast_bytes: int = 128 * 1024 * 1024
    group_rows: int = 20_000
    group_cells: int = 2_000_000
    fan_in: int = 16
    store_buckets: int = 8
    plain_cells: int = 25_000_000
    unsifted_bytes: int = 16 * 1024 * 1024

    def __post_init__(self) -> None:
        if (
            min(
                self.band_width,
                self.block_width,
                self.group_rows,
                self.group_cells,
                self.store_buckets,
            )
            < 1
        ):
            raise ValueError(f"widths and group sizes must be positive: {self}")
        if self.fan_in < 2:
            raise ValueError(f"fan_in must be at least 2, got {self.fan_in}")

    @classmethod
    def of(cls, spark: SparkSession) -> Limits:
        """Read the limits from the session configuration, falling back to the defaults."""
        return cls(
            *(
                int(spark.conf.get(f"spark.basketlens.{f.name}", str(f.default)))
                for f in fields(cls)
            )
        )
