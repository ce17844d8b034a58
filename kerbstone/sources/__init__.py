"""Data sources and storage: the portal, landing folder and warehouse."""
