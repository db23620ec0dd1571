"""Operators that prepare large text corpora for training language models.

Each module holds one operator as DataFrame functions; ``queries`` applies
them to whole tables of a folder.
"""
