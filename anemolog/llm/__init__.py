"""Operators that turn raw text into training data for language models.

Each module holds one operator and the job that applies it to a folder of
tables. Nothing else in the library imports this package.
"""
