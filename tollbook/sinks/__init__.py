"""Writers for the landing lake, versioned tables and published reports."""
