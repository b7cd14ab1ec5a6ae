"""Operators that turn raw documents into training data: filters, deduplication, packing, search."""
