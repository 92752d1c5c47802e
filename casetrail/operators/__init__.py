"""DataFrame -> DataFrame steps of the case-report flow."""
