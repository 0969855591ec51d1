"""Jobs over a data folder, the table store and the load job."""
