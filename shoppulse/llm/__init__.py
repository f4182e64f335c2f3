"""Operators that turn raw pages, documents and chats into training data."""
