"""Operators for preparing LLM training data from text, vectors and web pages.

Operators expect DataFrames with the following columns and leave other columns unchanged:

* documents: ``doc_id`` (integer) and ``text``
* vectors: ``vec_id`` (integer) and ``embedding`` (numeric array)
* pages: ``page_id`` (integer), ``url`` and ``html``

Ids may be null or duplicated. Columns added by an operator overwrite input columns of the same
name. Nothing else in the library depends on this package.
"""
