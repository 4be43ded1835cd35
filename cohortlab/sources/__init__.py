"""Readers and writers: the stored model and its append-only store, landed rows, headed CSV."""
