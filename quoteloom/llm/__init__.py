"""Operators that prepare a text corpus for training language models.

They take DataFrames of documents with an integer ``doc_id`` and a ``text`` column. Other columns
are ignored or passed through. Nothing else in the library depends on this package.
"""

from quoteloom.session import register_module_by_value

register_module_by_value(__name__)
