"""Reading landed files, writing curated ones, and catalog DDL."""
