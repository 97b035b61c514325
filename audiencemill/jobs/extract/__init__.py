"""Jobs for the client extract and its variants."""
