"""Jobs over the catalogue: each reads the dump tables under a root folder and returns a DataFrame."""
