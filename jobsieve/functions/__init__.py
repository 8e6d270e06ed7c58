"""Column-level building blocks: text, URLs, HTML references, rules, scores, keys."""
