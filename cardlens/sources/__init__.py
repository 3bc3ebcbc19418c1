"""Readers and writers for the transaction, rate, customer and feed tables."""
