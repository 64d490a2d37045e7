"""Text corpus preparation: duplicates, contamination, language, toxicity, tokens, links."""
