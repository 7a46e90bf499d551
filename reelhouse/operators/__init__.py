"""Operators over DataFrames: cleaning, joins, aggregations, ordering, sets, words and reports."""
