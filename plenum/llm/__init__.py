"""Preparing text corpora for language-model training.

Token counts and token files, near-duplicate groups, benchmark
decontamination, source mixing, pseudonyms, web archives, shard placement,
quality rules and language identification.  Each module holds one operator
from DataFrames to a DataFrame; ``plenum.llm.reports`` applies them to a folder
of tables with production parameters.  Nothing outside this package needs it.
"""
