"""Operators that turn a table of documents into training data.

Every operator takes a DataFrame with an id column and a text column, works on
all rows and whole texts, and returns a DataFrame. ``jobs`` binds them to a
folder of tables with production parameters.
"""
