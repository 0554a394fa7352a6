"""Preparing text corpora for language-model training: filtering, deduplication, mixing, packing.

Each module holds one operator that takes and returns DataFrames; ``queries`` applies them to
the corpus tables with production parameters.
"""
