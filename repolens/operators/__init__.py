"""DataFrame-to-DataFrame operators: numbering, merging, auditing, documents,
text indexing, search and bucket aggregations."""
