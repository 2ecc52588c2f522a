"""Readers: delivered tables, landed CSV/JSON/PDF content and folder listings."""
