SELECT * FROM observations WHERE tl_mittel IS NOT NULL AND NOT isnan(tl_mittel)
