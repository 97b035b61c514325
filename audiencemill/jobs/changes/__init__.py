"""Jobs that derive historical and current state from the client change feed."""
