"""Prepare text corpora for language-model training: extract, filter, deduplicate, decontaminate and mix.

The operators take DataFrames; ``jobs`` applies them to the tables in a data directory. Columns added by an
operator overwrite input columns of the same name, and all other columns are preserved.
"""
