"""Corpus preparation for language-model training: deduplication, decontamination, personal
data, quality rules, mixing, sharding and page text extraction over tables of documents."""
