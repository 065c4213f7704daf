"""Jobs for the claims desk's JSON record store."""
