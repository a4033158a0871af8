"""Text preprocessing for language model training: extraction, filtering, deduplication, redaction and packing.

Operators take a DataFrame of documents with the columns ``doc_id`` (an integer) and ``text``. Unless documented
otherwise, an operator returns each input row exactly once, with its original columns plus the result columns. An input
column with the same name as a result column is overwritten; no other name collisions are possible. Empty input
produces empty output.

``jobs`` applies each operator to a directory of tables. Nothing outside this package depends on it.
"""
