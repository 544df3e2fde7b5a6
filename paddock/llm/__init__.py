"""Operators for preparing large text corpora: duplicates, search, sharding, languages, packing,
tokenizing, page text, secrets and URL rules. :mod:`paddock.llm.queries` applies each to whole tables."""
