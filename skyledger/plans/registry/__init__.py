"""The aircraft registry: typed tables, key audits and owner entity resolution."""
