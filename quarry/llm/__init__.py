"""Operators for preparing language-model training text: duplicates, language, secrets,
toxicity, tokenisation and packing.  Each module holds one operator; ``jobs`` applies them
to a folder of tables."""
