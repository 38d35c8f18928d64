"""DataFrame operators over lines, words, topic records, offsets and progress events.

Each operator takes and returns DataFrames and is built from Spark's own
relational operators (aggregates, joins, windows), so Catalyst plans it.
"""
