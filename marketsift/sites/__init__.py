"""Site-specific page layouts and rules for parsing cards into records."""
