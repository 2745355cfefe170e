"""Corpus preparation for language-model training: cleaning, de-duplication,
tokenization, packing and vector search over tables of documents, pages and
embeddings."""
