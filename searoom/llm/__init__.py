"""Text corpus preprocessing for language model training.

Operators read the ``doc_id`` and ``text`` columns, plus any others noted in their docstrings. Words
are delimited by ASCII whitespace. Predefined queries are in ``queries``.
"""
