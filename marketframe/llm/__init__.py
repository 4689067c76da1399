"""Preparation of text corpora: filtering, de-duplication, scanning and tokenisation of documents."""
