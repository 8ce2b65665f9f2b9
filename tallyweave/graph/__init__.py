"""Algorithms over the citation graph. Each takes a `CitationGraph` and returns a DataFrame."""
