"""Operators that turn raw pages, documents and conversations into training data for language models.

Each module documents how its operator handles nulls, empty and very long texts, ties and duplicate rows. Two
rules apply to all operators: an empty input produces an empty result, and an output column overwrites any input
column with the same name.
"""
