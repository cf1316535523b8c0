"""Jobs that build and maintain the warehouse, from landed files to materialized aggregates."""
