"""Writers: the date-partitioned raw zone and serving table, quarantine tables, JDBC."""
