"""Sources: JDBC databases, their catalogs, and the lake's own folders."""
