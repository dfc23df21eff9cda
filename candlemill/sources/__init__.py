"""Input tables, the partitioned data lake, keyed tables and the SQL catalog."""
