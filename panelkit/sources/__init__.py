"""Reading panels and area lookups, and writing the consolidated export."""
