"""Business reports, implemented as functions that take warehouse tables and return a DataFrame."""
