"""Text corpus preparation for language models: filtering, deduplication, scoring and packing.

The operators take DataFrames with an integer ``doc_id`` column and a ``text`` column. Extra columns
never affect results, regardless of their names: reports drop them and filters pass them through.
Nothing else in the library depends on this package.
"""
