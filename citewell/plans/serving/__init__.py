"""Serving tables for the chat bot and dashboard, and the responses built from them."""
