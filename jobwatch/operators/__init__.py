"""Operators: filters, enrichments, reductions, joins and ranking."""
