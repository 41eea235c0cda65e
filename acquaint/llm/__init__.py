"""Text corpus preprocessing for language model training.

Each operator takes a ``DataFrame`` with ``doc_id`` and ``text`` columns and documents any other
requirements in its docstring. ``acquaint.llm.reports`` applies the operators to a directory of
tables. The rest of the library doesn't depend on this package.
"""
