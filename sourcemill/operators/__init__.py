"""DataFrame-to-DataFrame operators: extraction, merges, checks, vocabulary, search and reports."""
