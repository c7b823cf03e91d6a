"""DataFrame -> DataFrame operators of the staffing model."""
