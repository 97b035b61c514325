"""Jobs that train machine learning models."""
