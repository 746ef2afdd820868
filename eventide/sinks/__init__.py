"""Writers: idempotent batch tables, keyed tables, Avro files and JDBC tables."""
