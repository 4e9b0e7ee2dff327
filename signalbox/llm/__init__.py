"""Jobs that turn a corpus of documents into training data for language models.

Operators read only the specified input columns, so other column names cannot conflict.
They return one row per input row, including duplicates, and treat null text as an empty string.
"""
