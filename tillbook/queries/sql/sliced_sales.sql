-- Every fact row once for each slicer that selects it, found by trying them all.
SELECT slicer_id, stored_fact.*, date, country
FROM stored_fact
LEFT JOIN stored_dates USING (date_key)
LEFT JOIN stored_locations USING (location_key)
JOIN dashboard_slicers
    ON (date_from IS NULL OR date >= date_from)
   AND (date_to IS NULL OR date <= date_to)
   AND (coalesce(len(countries), 0) = 0 OR list_contains(countries, country))
