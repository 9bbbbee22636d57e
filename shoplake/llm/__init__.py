"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents (``doc_id``,
``text``, ``lang``, ``source``, ``n_chars``), web pages, or conversations:
near-duplicate groups, token files, page rendering, source mixing, benchmark
decontamination, toxicity scores, size-bounded shards, quality votes,
boilerplate lines, chat formatting, SimHash components and periodic runs; one
mines hard negatives from a table of embeddings.
"""
