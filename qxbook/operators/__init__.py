"""Actuarial and data-management logic as DataFrame transformations, independent of storage paths."""
