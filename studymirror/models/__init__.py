"""Models trained on registry data with MLlib."""
