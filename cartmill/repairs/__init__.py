"""Post-cleaning repairs for missing brands, prices and user details, and inconsistent spellings."""
