"""Preparing text for language-model training: cleaning, deduplicating, tokenizing and packing.

Each module holds one operator that takes and returns DataFrames;
``queries`` applies them to whole tables with production settings.
"""
