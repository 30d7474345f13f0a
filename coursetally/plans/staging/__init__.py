"""Typed staging tables for payments, visits and sale events."""
