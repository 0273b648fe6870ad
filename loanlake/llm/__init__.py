"""Operators that turn raw documents into training data for language models.

Operators read the ``doc_id`` (integer) and ``text`` columns unless documented otherwise. When an
operator passes its input columns through, result columns overwrite any with the same name.
An empty input produces an empty result with the usual schema. Nothing else in the library depends
on this package.
"""
