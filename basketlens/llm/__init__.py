"""Text preprocessing for language-model training: filtering, deduplication, mixing and packing.

Each operator takes a DataFrame with its documented input columns, usually ``doc_id`` and ``text``, and
returns its own output schema. Other input columns are ignored, so they never collide with output
columns. Null text is treated as empty, text is never truncated on read, and empty input produces an
empty result. Each operator's docstring describes how it handles null ids, ties and duplicate rows.
"""
