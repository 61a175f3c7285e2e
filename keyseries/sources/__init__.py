"""Sources: landed provider responses to observation rows, and file import/export."""
