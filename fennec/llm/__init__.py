"""Operators for preparing large text corpora for language-model training.

Each module holds one operator with a general interface; ``queries`` applies
them to whole tables with production settings.
"""
