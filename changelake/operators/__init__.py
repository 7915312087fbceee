"""DataFrame -> DataFrame operators over change events, change logs and table state."""
