"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them.

Each module implements one DataFrame transformation, and ``queries`` applies them to the corpus tables.
Unless documented otherwise, a *word* is a sequence of characters other than space, tab, line feed, vertical tab, form
feed and carriage return. Documents are always processed whole, so the longest one must fit in a single task's memory.
"""
