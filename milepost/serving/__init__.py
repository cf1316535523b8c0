"""Serving layer for the warehouse: the accident list, pagination and yearly reports."""
