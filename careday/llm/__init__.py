"""Operators that prepare a text corpus for language-model training.

Each module holds one operator: cleaning, near-duplicate removal, personal data,
token counts, packing, chat formatting and learned quality and toxicity scores.
Operators take DataFrames and column names.  Columns they do not name never
reach them, so extra or clashing columns in the input do no harm.
"""
