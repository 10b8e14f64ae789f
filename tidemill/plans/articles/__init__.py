"""Article text extraction from saved web pages, binary bag-of-words vectors and cosine similarity.

An article has a ``doc_id`` and a ``text``. Its vector has a 1 for each distinct word, so the
cosine similarity of two articles is their shared word count divided by the square root of the
product of their distinct word counts.
"""
