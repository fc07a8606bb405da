"""Operators that prepare a text corpus for language-model training.

Every operator takes DataFrames and returns DataFrames; ``corpus_jobs`` applies them to a
folder of tables. A corpus is a table with a unique ``doc_id`` and a ``text``; other
columns are carried or ignored, never relied on.
"""
