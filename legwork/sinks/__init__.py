"""Writers that overwrite, append to and update tables."""
