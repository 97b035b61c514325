"""Fast sketch-based estimates, each with a documented error bound."""
