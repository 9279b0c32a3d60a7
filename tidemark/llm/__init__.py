"""Preparing a text corpus for language-model training.

Each module holds one operator that takes and returns DataFrames;
``runs`` applies them to a folder of tables.
"""
