"""Input dataset definitions: field layouts, validation rules and typed columns."""
