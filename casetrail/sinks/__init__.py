"""Writers for the raw, trusted and refined zones and the catalog."""
