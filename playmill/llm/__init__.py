"""Text preprocessing for language model training: filtering, deduplication, privacy, formatting and tokenization.

Operators take a DataFrame of documents with at least ``doc_id`` and ``text``. Unless documented otherwise, an
operator returns one row per input row and passes all other columns through, regardless of their names. An input
column with the same name as an output column is overwritten. Empty input produces empty output.
"""
