"""Reading tables and landing text; writing text, CSV and models."""
