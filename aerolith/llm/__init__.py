"""Preparing text corpora for language-model training.

Each module holds one operator with a DataFrame interface; ``jobs`` applies them to stored tables.
"""
