"""Preparing training text for language models: one module per operation, each usable on its own."""
