"""Text corpus preparation for language-model training: cleaning, deduplication, mixing, packing and search.

Operators take a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column. Operators that return
documents preserve all other columns, except that an output column overwrites an input column of the same name.
Nothing else in boxsift depends on this package.
"""
