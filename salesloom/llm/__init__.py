"""Operators that prepare text, pages, vectors and chats as training data.

Each module holds one operator with a general DataFrame interface and the
query that applies it to a landed table.
"""
