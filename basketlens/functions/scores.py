"""Score quantization to six decimal places, so that floating-point noise does not affect rankings."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, rint

SCORE_SCALE = 1e6


def quantize_score(score_col: str) -> Column:
    """Scale a score column by ``SCORE_SCALE`` and round to the nearest integer."""
    return rint(col(score_col) * SCORE_SCALE)


def quantize_score_array(scores: np.ndarray) -> np.ndarray:
    """Quantize a NumPy array of scores inside a task, matching ``quantize_score``."""
    scaled = scores * SCORE_SCALE
    return np.rint(scaled, out=scaled)
