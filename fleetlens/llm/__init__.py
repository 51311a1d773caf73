"""Operators that turn a raw text corpus into training data.

Each module holds one operator over a table of documents; ``jobs`` holds the
ready-made jobs over a folder of tables. Nothing outside this package needs it.
"""
