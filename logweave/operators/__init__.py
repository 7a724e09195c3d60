"""Reusable operators: size-checked lookups and the range join, aggregates, ordered scans, PageRank."""
