"""Security analytics implemented as DataFrame transformations."""
