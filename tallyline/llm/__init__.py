"""Operators that turn a table of documents into training data for language models.

A documents table has an integer ``doc_id`` column, a ``text`` column, and optionally others. Unless documented
otherwise, an operator returns its input rows with its output columns added, replacing any input columns of the
same name. Null text is treated as empty, and an empty table produces an empty result.
"""
