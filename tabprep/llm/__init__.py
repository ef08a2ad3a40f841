"""Operators that prepare text, pages, chats and vectors for training language models."""
