"""Preparing text corpora for language-model training.

Every module is one operator: quality selection, similarity joins, benchmark
decontamination, source mixing, sharding, token counts, license and secret
scans, main-text extraction from HTML, and conversation formatting. Operators
take and return DataFrames; each module ends with the job that applies its
operator to the tables of a folder.
"""
