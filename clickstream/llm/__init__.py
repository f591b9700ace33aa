"""Operators that turn crawled pages, documents and chats into training data.

Each module holds one operator with its own general interface, and a query
function of (spark, dataset root) that applies it to a whole stored table.
Nothing outside this package imports it.
"""
