"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface, plus a job of
``(spark, folder)`` that applies it to a whole table:

- ``mixing``: mix sources to target weights
- ``token_store``: token ids in a binary format with keyed access
- ``scoring``: language-model scores
- ``near_dedup``: groups of near-duplicate documents
- ``pieces``: SentencePiece encoding and decoding
- ``secret_scan``: credentials in text
- ``exact_dedup``: groups of equal texts
- ``language``: language identification
- ``neighbours``: approximate nearest neighbours
- ``line_dedup``: repeated and nearly repeated lines
- ``set_join``: groups of documents with similar sets of shingles
- ``search``: ranked lexical search for many queries at once
- ``prefix_trie``: beginnings that conversations share
"""
