"""Jobs over the airport tables: reports, ingestion, catalog, views and exports."""
