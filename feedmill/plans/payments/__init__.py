"""Payments: reconciliation with orders, status history and failure prediction."""
