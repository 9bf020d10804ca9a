"""Preparing web text for language-model training."""
