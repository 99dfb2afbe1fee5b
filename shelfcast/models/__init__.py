"""Model files shipped with the library."""
