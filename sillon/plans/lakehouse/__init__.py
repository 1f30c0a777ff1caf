"""Historical lakehouse: Bronze, Silver and Gold layers built from crop sheets, regional tables and climate data."""
