"""Text preprocessing for language model training: extraction, filtering, deduplication and packing.

Unless documented otherwise, operators take a DataFrame with an integer `doc_id` and a `text` column.
Reporting operators ignore all other columns; filtering operators pass them through, regardless of name.
"""
