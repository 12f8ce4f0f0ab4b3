"""Operators for preparing training text: filtering, de-duplication, search, tokens and packing."""
