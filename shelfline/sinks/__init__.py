"""Writers: safe table replacement, partitioned history folders and run logs."""
