"""Text corpus preprocessing for language model training: filtering, deduplication, tokenisation and packing.

Operators read only their documented columns. ``carry`` lists the input columns to pass through to the output
(the id by default). If a passthrough column has the same name as a result column, the result column replaces it.
"""
