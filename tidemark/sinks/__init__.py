"""Writers: the warehouse of targets and state, audit records, CSV parts and JDBC."""
