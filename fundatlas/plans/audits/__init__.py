"""Audits that detect funding that would be dropped, misallocated or double-counted."""
