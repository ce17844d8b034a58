"""Data model layers: staging views, marts and the reports built on the marts."""
