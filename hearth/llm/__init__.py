"""Preparation of text corpora for language models: filters, near-duplicates, tokens, chats.

Every module holds one operator with its own general interface; ``queries`` applies them
to the tables of a dataset folder.  Nothing else in the library imports this subpackage.
"""
