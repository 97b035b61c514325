"""Scalar column expressions for text, CSV lines, card numbers and wallet addresses."""
