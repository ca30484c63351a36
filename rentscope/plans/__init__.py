"""Query plans: each function takes ``Tables`` (and parameters) and returns a lazy DataFrame."""
