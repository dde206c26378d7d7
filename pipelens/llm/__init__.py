"""Preparation of training text: quality, duplicates, leaks, personal data, tokens, pages, archives and chats."""
