-- Declared areas beside those of the track's ends.
SELECT id, tripkey, area_o, area_d, o.area_code AS gps_area_o, d.area_code AS gps_area_d,
    area_o = o.area_code AS origin_agrees, area_d = d.area_code AS destination_agrees
FROM trip_tracks
JOIN trip_facts USING (id, tripkey)
LEFT JOIN position_areas AS o ON o.lat = first_lat AND o.lon = first_lon
LEFT JOIN position_areas AS d ON d.lat = last_lat AND d.lon = last_lon
