"""Road-safety analyses not covered by the marts."""
