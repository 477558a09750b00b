"""Reading raw tables, CSV import and export, and stored tables."""
