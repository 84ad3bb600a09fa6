"""DataFrame operators over chart credits, entries, scores and series."""
