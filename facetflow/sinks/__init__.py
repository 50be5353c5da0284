"""Writers: typed tables, refreshes, batch loads, partitioned layouts, bulk files, JDBC."""
