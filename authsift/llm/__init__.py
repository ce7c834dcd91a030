"""Operators that turn a raw text corpus into training data. Nothing else in the library depends on them."""
