"""Reports and audits on top of the usage counts."""
