"""Input tables, stored layers and export formats."""
