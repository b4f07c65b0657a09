"""Preparation of text corpora for language-model training, as Spark jobs.

One module per job; ``queries`` applies each to a folder of tables.
"""
