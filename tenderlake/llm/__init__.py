"""Operators that turn web pages and raw documents into training data for language models."""

from tenderlake.session import register_pickle_by_value

register_pickle_by_value(__name__)
