SELECT location_sk, location_id FROM location_versions WHERE is_current
