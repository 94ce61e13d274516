"""Inputs: tables, file streams, message logs and numbered batches."""
