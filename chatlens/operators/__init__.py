"""Report operators over the canonical chat table."""
