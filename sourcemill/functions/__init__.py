"""Column expressions shared by operators: text normalisation, tokens, trigrams and JSON helpers."""
