"""Operators that turn raw web documents and conversations into training data."""
