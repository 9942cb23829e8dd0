"""Readers and writers: tables, the legacy text export, the model store."""
