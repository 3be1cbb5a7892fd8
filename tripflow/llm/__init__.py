"""Operators that turn a crawled text corpus into training data, and the queries over its tables."""
