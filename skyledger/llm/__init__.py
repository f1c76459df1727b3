"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with ``doc_id`` and ``text`` columns. Each operator reads only the columns it
specifies, so extra columns never affect the result, regardless of their names. The rest of the
library does not depend on this package.
"""
