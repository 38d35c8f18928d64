"""Operators that turn a raw document collection into training data.

Every operator takes a DataFrame and returns a DataFrame.  ``queries`` holds ready-made
jobs over a folder of tables.
"""
