"""Preparing text for training language models: cleaning, counting, tokenizing, mixing, searching and auditing."""
