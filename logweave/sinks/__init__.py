"""Report writers and the legacy all-text form."""
