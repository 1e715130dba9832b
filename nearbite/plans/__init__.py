"""Named queries and the daily jobs built from the operators."""
