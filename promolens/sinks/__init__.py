"""Writers: the daily fact table and CSV reports."""
