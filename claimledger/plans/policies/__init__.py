"""Jobs that load, validate, update and export the policy master."""
