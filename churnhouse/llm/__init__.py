"""Corpus preparation for language model training: extraction, filtering, deduplication, tokenization and packing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Null text is treated as empty,
and empty input produces empty output. Extra columns may have any name: operators that add columns overwrite those with
the same name, and operators that return their own schema ignore them.
"""
