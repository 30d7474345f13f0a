"""Operators that turn a text corpus into training data for language models.

Documents are rows with an integer `doc_id` and a `text`. Unless documented otherwise, null text is
treated as empty, null or duplicate `doc_id` values get no special handling, other columns are
ignored regardless of their names, and empty input produces empty output.

Nothing else in the library imports this package.
"""
