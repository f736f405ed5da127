"""Writers: whole tables, partitions, views, sorted tables, CSV files and topics."""
