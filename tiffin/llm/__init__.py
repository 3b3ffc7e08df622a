"""Preparing large text and web-page corpora for training language models."""
