"""Reconciliation logic, implemented as DataFrame transformations."""
