"""Operators that turn raw text, web pages and chats into training data for language models.

Nothing else in the library imports this subpackage, so it can be omitted from an installation.
"""
