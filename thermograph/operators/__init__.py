"""DataFrame-to-DataFrame transformations of the station-trend jobs."""
