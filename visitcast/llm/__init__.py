"""Operators that turn a table of documents into training data for language models.

A document table has an integer ``doc_id`` and a ``text`` column; data mixing and secret scanning also read ``source``.
Other columns are ignored or passed through regardless of name. Nothing else in the library depends on this subpackage.
"""

from visitcast.session import register_pickle_by_value

register_pickle_by_value(__name__)
