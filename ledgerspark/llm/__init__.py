"""Preparation of text for training language models: archives, filters, de-duplication, tokens and chats.

Every operator takes DataFrames and returns DataFrames; :mod:`ledgerspark.llm.queries`
applies each to a table folder.  Nothing else in the library imports this package.
"""
