"""Operators that prepare text for language-model training.

Each module holds one operator on DataFrames: extraction, licence scans, shards, chat
formatting, tokenising, near duplicates, token counts, decontamination, repeated
passages and quality rules. ``jobs`` applies them to whole tables.
"""
