"""Writers: console, text files, Kafka records and JDBC tables."""
