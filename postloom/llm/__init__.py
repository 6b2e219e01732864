"""Preparing text corpora for language-model training: filtering, deduplication, mixing and packing.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Null text is always treated
as an empty string, and words are delimited by ASCII whitespace unless an operator documents otherwise.
Nothing else in the library depends on this package.
"""
