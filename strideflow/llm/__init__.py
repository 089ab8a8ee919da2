"""Preparation of training text for language models.

Each module is one operator on DataFrames; ``queries`` applies them to the
stored tables. Nothing outside this package imports it.
"""
