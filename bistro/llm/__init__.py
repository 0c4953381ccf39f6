"""Operators for preparing language-model training data: near and exact de-duplication, tokenising,
language identification, mixing, personal data and secret detection, vector search and chat logs.

Every operator takes and returns DataFrames; ``queries`` applies them to landed tables.
"""
