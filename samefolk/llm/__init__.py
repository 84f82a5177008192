"""Operators that turn a table of documents into training data for language models.

All operators follow the same conventions. Documents have ``doc_id`` and ``text`` columns. An
operator that adds columns returns every input row exactly once, including duplicates and rows with
null ids. Other columns pass through, but an input column with the same name as an output column is
overwritten. Empty input produces empty output. Texts are always processed in full.
"""
