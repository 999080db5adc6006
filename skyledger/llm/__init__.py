"""Operators that prepare text, vectors, pages and chats for training language models."""
