"""I/O for published source files, date-partitioned directories, tables, databases and HTTP."""
